"""Models trained on the report archive."""
