"""Warehouse business logic as DataFrame transformations that never modify tables."""
