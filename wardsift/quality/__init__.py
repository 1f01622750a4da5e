"""Data quality audits of extract exclusions and source defects."""
