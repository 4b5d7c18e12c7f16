"""Corpus preparation for language-model training: filters, scans, dedup, scoring, mixing and sharding."""
