"""Ingestion and validation jobs for the source tables."""
