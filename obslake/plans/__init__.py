"""Table definitions: each a DataFrame -> DataFrame function."""
