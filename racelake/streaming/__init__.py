"""Incremental flows: ingest, cleaning, running aggregates and dimension merges."""
