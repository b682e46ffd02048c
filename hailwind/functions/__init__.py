"""Column expressions for timestamps, numbers, text, JSON values and message formats."""
