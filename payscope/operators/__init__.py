"""Joins, derived columns, risk features, dispute rules and data-quality checks."""
