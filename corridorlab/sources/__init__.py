"""Reading study tables and raw export lines; writing report tables."""
