"""Ingestion of raw export files from the landing zone."""
