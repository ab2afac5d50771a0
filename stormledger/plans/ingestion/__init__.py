"""Ingestion: from the paginated JSON feed to one CSV directory per source."""
