"""Column expressions over feed text."""
