"""Relational jobs over event tables, headers, coverage and releases."""
