"""Column expressions for raw text parsing, monetary calculations and date arithmetic."""
