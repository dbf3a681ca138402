"""Data profiling for the raw layer: missing values, quality trends and key skew."""
