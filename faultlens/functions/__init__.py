"""Column expressions: time arithmetic, event codes and the CSV line format."""
