"""Column expressions shared by every job: parsing, rounding, labels, names."""
