"""Structured Streaming jobs that keep counts, the model and answers up to date."""
