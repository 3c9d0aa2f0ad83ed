"""Readers and writers: the catalog's tables, listing bytes and CSV files."""
