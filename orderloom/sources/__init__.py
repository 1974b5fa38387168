"""Readers for the raw extracts and the purchase order feed."""
