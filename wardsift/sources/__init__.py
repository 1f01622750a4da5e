"""Readers for files, catalog tables and SQL warehouses, and storage for named result tables."""
