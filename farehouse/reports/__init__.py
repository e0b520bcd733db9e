"""Business reports. Each takes Silver trips, stored or computed, and returns a DataFrame."""
