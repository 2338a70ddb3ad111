"""Schema-agnostic operators. Each takes DataFrames and column names, and returns new DataFrames."""
