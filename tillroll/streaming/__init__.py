"""Structured Streaming jobs that keep results current while raw log files keep arriving."""
