"""Ingestion of unvalidated upstream feeds into the source layer."""
