"""Reading, validating, parsing and writing log lines."""
