"""Data-quality audits of raw deliveries and the trips derived from them."""
