"""Data delivery to researchers: CSV exports, pseudonymised releases and development samples."""
