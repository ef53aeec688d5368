"""Quotemill: streaming and batch analytics over one-minute stock bars, on PySpark."""

__version__ = "0.1.0"
