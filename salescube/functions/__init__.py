"""Column expressions for money, dates, labels and text."""
