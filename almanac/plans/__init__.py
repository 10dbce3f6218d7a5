"""Analyses over names, game sales and the rental store, plus ingestion and reports."""
