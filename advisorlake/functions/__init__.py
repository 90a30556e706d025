"""Column expressions: parsing of report cells and display masks."""
