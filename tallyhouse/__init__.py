"""Tallyhouse: cleaning, reconciliation and analytics for retail-bank extracts on Apache Spark."""

__version__ = "0.1.0"
