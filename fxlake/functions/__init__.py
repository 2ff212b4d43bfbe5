"""Column expressions shared by the operators.  Every function here returns a
built-in Spark ``Column``; none is a user-defined function."""
