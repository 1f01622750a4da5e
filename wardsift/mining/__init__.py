"""Frequent diagnosis and pathway mining, network analysis, similarity search and related codes."""
