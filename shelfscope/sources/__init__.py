"""Readers and writers: input tables, feed documents, catalog files."""
