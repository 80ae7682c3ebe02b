"""Ingest nested plan documents, normalize them into entity tables and version the entities."""
