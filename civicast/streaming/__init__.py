"""Structured Streaming jobs: continuous cleaning, counts and upserts."""
