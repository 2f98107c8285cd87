"""Readers and writers for tables, key files and result CSVs."""
