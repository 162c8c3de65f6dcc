"""Table-in, table-out monitoring computations."""
