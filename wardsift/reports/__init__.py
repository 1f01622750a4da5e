"""Exact and approximate reports on hospitals and physician services."""
