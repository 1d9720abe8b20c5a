"""Column expressions shared by the operators (vectors, text, parsing, statistics)."""
