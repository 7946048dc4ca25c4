"""Column-level helpers and domain constants."""
