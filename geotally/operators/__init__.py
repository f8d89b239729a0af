"""Table-level DataFrame operators.  Each takes and returns DataFrames and
names its columns by parameter where a caller may want other tables."""
