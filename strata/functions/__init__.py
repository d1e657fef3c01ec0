"""Column expressions that conform raw values."""
