"""Column expressions shared by the analyses: parsing, money and row tests."""
