"""Schemas, input tables, landed files and stored layer tables."""
