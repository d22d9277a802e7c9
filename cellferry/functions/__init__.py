"""Column expressions over bytes, keys and cells."""
