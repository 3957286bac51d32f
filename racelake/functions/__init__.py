"""Column expressions: text parsers, header names and CSV fields."""
