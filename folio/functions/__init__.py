"""Column functions and the per-row HTML scanner used inside Arrow batches."""
