"""Column expressions: numbers, names, CSV cells and literals."""
