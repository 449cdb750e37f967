"""Column expressions: business rules, strict casts and text helpers."""
