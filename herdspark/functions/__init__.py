"""Column-level helpers: rounding, NaN handling, nested values, labels."""
