"""Whole jobs composed from the operators: read, transform, write."""
