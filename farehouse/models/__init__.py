"""Models trained on Silver trips.

Each model aggregates the trips to counts or moments in one or two passes, then fits on those
aggregates. No model samples the trips, and no optimiser iterates over individual trips.
"""
