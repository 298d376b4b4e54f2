"""Operators for preparing text corpora: tokenizing, filtering, deduplication, scoring and archiving."""
