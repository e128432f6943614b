"""Column expressions: text parsing, flags, vector arithmetic and seeded hashes."""
