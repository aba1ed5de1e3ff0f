"""Structured Streaming jobs: request scoring and continuously revised machine risk."""
