"""End-to-end jobs: reports, exports, saved tables, exactly-once loads, and per-query entry points."""
