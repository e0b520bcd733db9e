"""Load scenarios: reading deliveries, overwriting monthly partitions and merging batches."""
