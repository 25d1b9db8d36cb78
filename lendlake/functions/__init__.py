"""Column expressions for timestamps, text and seeded random values."""
