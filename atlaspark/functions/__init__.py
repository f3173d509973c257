"""Column expressions: postal codes, text, projection, dot styling."""
