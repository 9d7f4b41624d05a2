"""Column expressions for text, calendar periods and exact ratios."""
