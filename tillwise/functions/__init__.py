"""Column expressions for parsing, exact arithmetic, business bands and data quality rules."""
