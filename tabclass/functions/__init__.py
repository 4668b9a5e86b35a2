"""Column expressions shared by operators: keyed hash, labels, missing-value tests."""
