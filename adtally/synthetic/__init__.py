"""Seeded synthetic source tables of any size, for load testing the warehouse."""
