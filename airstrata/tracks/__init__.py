"""Per-aircraft trajectory analyses."""
