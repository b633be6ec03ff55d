"""DataFrame-to-DataFrame operators: extraction, scoring, replay and history."""
