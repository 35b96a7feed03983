"""Column expressions shared by the operators: rounding, returns, time text,
quote message coding.  Every function returns a native Spark ``Column``."""
