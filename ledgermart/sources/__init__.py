"""Schema declarations, readers and ingestion for the warehouse's source tables."""
