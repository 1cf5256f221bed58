"""Column expressions shared by the operators: parsing, indicators and calendar rules."""
