"""Column expressions used across the scoring jobs."""
