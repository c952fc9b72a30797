"""Readers and writers for tables, CSV files, batch files and the message topic."""
