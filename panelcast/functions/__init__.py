"""Column expressions: cleaning rules, header matching and rolling statistics."""
