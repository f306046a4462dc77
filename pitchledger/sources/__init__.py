"""Readers and writers for data folders, CSV extracts, the table store and relational databases."""
