"""Column expressions for wall-clock time, categorical features, error metrics and trip line parsing."""
