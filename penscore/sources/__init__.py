"""Readers of the operational tables and the score stores."""
