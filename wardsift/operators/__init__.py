"""Distributed operators that are resistant to data skew."""
