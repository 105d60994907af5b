"""Data lake ingestion: format conversion, header validation and raw file archiving."""
