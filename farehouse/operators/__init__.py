"""Reusable DataFrame transforms: validation, deduplication, lookups, percentiles and graphs."""
