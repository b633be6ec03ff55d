"""End-to-end jobs built from the operators: refresh, backfill and named queries."""
