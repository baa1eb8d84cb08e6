"""Column expressions shared across jobs. Nothing in this package triggers a Spark action."""
