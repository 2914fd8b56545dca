"""Operators: fact extraction, search, stores and merges, enrichment, skew-safe joins."""
