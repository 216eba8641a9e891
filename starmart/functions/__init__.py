"""Column expressions: names, flags, money and dates."""
