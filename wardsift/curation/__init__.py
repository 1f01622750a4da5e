"""Maintenance of the source tables for extracts: submissions, revisions and the patient index."""
