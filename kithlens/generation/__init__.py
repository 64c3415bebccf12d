"""Deterministic synthetic data generation for the base tables."""
