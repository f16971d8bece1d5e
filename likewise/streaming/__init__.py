"""Structured Streaming jobs that keep daily sets, active hours and the
feature table current as log files arrive."""
