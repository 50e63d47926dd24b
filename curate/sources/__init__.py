"""Readers for the order feeds: database, API responses, file drops and tables."""
