"""Data-quality reports on rejected, duplicate, late-arriving and unmatched records."""
