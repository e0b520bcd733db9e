"""Streaming jobs that stop and resume as new deliveries arrive."""
