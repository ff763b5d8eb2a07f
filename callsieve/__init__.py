"""Scam detection for telephone call records on Apache Spark."""

__version__ = "0.1.0"
