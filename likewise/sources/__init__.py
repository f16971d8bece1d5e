"""Readers and writers: raw logs, day windows, dictionaries, text formats
and the day-partitioned daily set store."""
