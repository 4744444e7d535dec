"""Readers: raw log lines, store revenue handover files and the enriched CSV."""
