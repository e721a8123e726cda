"""Structured Streaming jobs: landed files stream into staging, quality and the sales mart."""
