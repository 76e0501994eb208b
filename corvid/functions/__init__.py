"""Column expressions and small UDF helpers shared by the operators."""
