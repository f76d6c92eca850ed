"""Column expressions and conversions between Arrow lists and NumPy matrices."""
