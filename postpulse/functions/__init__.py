"""Column expressions for JSON, time and text."""
