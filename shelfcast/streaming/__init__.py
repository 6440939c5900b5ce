"""Structured Streaming jobs over the receipt feed."""
