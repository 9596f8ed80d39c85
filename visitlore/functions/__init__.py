"""Column-level helpers: text, times, JSON values, identifiers and vectors."""
