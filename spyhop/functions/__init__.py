"""Column expression helpers shared across the library."""
