"""DataFrame -> DataFrame operators: extraction, sets, encodings, scoring,
statistics, seeds, activity profiles and training."""
