"""Data readers, table storage and the shared scratch folder."""
