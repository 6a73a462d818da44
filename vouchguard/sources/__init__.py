"""Declared schemas, readers, writers and stored tables."""
