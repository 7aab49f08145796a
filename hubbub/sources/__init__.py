"""Schemas, readers and writers for landed files, stored tables and databases."""
