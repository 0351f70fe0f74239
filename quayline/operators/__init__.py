"""Generic DataFrame operators, parameterized by column name and free of supply chain logic."""
