"""Schemas, readers and writers for the stored tables."""
