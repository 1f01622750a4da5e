"""Normalization, indexing, tagging and validation of clinical codes and code lists."""
