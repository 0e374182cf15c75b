"""Readers and writers for raw folders, delimited text, tables and collections."""
