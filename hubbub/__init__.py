"""Hubbub: load forum and microblog activity and report on it with Spark."""

__version__ = "0.1.0"
