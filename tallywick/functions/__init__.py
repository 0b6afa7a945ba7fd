"""Column expressions shared by the operators, readers and writers."""
