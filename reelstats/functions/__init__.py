"""Column expressions shared by the operators: field parsing, time buckets, text keys."""
