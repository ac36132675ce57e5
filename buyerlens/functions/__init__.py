"""Column expressions that apply business rules to individual line items, fields and numbers."""
