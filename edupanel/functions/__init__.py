"""Column expressions and join helpers used throughout the package."""
