"""Lintel: clean, profile, model and explain large tables with Spark."""

__version__ = "0.2.0"
