"""Column-level helpers: strict JSON field checks and time conversions."""
