"""Column expressions. All use built-in functions, and none depends on the session time zone."""
