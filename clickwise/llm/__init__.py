"""Operators over large text corpora: deduplication, scoring, filtering and mixing."""
