"""Data profiling: shape, duplicates, frequencies, distributions, missing values and statistics."""
