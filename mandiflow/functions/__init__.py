"""Column expressions: feature formulas, text parsing, JSON and HTML decoding."""
