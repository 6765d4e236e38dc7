"""Column expressions for business rules and numeric handling, shared across operators."""
