"""Readers and writers for raw tables, CSV and GeoJSON source files, job outputs and upserted tables."""
