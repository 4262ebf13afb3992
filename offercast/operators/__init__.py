"""Generic DataFrame operators, parameterized by column name, with no loan-specific logic."""
