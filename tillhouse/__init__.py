"""Tillhouse: a retail invoice lakehouse on PySpark."""

__version__ = "0.1.0"
