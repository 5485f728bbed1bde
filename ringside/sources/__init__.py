"""Readers and writers: the raw tables, file formats and page snapshots."""
