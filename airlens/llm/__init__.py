"""Corpus preparation for language-model training: scans, deduplication, filters and tokens."""
