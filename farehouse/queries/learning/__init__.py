"""Models trained on historical deliveries and applied to the next delivery."""
