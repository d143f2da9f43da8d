"""Column expressions for parsing, dates and geometry."""
