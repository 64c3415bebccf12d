"""Sketches for approximate aggregation in bounded memory."""
