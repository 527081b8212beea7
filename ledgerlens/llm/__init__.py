"""Operators that prepare training data for language models: sharding, deduplication, packing, mixing and scoring."""
