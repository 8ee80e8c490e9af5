"""Starloom keeps a retail star schema up to date from full source extracts, on Spark."""

__version__ = "0.1.0"
