"""Column expressions for value-level rules, independent of any table or join."""
