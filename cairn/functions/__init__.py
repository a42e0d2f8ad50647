"""Column-level rules as built-in Spark expressions (no Python per row)."""
