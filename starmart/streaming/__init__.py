"""Structured Streaming jobs over admission files as they arrive."""
