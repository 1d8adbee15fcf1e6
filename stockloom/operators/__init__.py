"""Domain-agnostic DataFrame operators that scale to large and skewed data."""
