"""Candlemill: load daily stock bars with Spark and turn them into indicator and sector marts."""

__version__ = "0.1.0"
