"""Structured Streaming jobs: link and upload command streams merged into keyed tables."""
