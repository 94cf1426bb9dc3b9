"""Column expressions: exact rate rounding and the business rules."""
