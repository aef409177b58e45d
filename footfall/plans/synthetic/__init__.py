"""Deterministic synthetic traffic of any size, for load tests."""
