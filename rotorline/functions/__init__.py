"""Column expressions for text, JSON, numbers, timestamps and angles."""
