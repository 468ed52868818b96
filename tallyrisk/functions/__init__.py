"""Column expressions: text, raw cells, dates, numbers, money, JSON and CSV."""
