"""Table-level operators, each a DataFrame-to-DataFrame function."""
