"""Ingest and validate station network data, and maintain the tables derived from it."""
