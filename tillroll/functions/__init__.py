"""Column expressions: parsing landed text, calendar parts and report formats."""
