"""Operators that prepare training data for language models: filters, near-duplicates, packing."""
