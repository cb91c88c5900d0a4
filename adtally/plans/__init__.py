"""Batch jobs that build and maintain the star schema."""
