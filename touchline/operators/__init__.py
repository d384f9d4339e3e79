"""Domain-agnostic DataFrame operations, parameterized by column name."""
