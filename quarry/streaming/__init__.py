"""Structured Streaming sources, transforms and runners."""
