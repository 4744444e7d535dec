"""Operators for preparing language-model training data: cleaning, deduplication, search and formatting."""
