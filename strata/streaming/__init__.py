"""Structured Streaming loads of the sales feed."""
