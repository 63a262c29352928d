"""Column expressions built only from Spark built-ins, so they stay in generated code."""
