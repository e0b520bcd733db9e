"""Streaming jobs that update the lake as trip files arrive.

Each job returns a started `StreamingQuery`. Progress is checkpointed in the lake and all writes
are idempotent, so a restart neither loses nor double-counts rows.

Deduplication state is kept in month-partitioned tables rather than Spark's state store. Bounding
the state store requires a watermark, which silently drops late rows, and a single pickup dated
years in the future would advance it past every real trip.
"""
