"""Column expressions shared by the operators (hashing, vectors)."""
