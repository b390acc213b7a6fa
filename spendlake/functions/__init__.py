"""Column expressions for parsing, keys, dates, text, JSON, CSV and vectors."""
