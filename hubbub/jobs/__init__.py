"""Batch entry points that take paths and parameters and write tables or reports."""
