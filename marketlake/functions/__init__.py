"""Column expressions and reusable DataFrame steps shared by the operators."""
