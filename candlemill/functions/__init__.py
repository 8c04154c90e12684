"""Building blocks of the operators: column expressions, and the matrix arithmetic that runs inside tasks."""
