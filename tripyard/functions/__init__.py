"""Column expressions for casts, date and time arithmetic, dataset names and user-defined functions."""
