"""Readers and writers that use explicit schemas and never overwrite existing data."""
