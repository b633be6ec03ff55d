"""Structured Streaming jobs that keep observations and scores current."""
