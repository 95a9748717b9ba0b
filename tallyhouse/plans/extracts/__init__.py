"""Ingestion and pre-load validation of raw extract files."""
