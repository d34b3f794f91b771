"""Operators for preparing text corpora: counting, encoding, sharding, filtering, scoring and deduplication."""
