"""Column expressions and numeric helpers for processing Arrow batches on executors."""
