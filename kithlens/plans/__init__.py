"""Batch jobs: the standard reports and the analyses that build on them."""
