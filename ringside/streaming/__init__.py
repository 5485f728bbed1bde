"""Structured Streaming versions of the ingest jobs (see :mod:`ringside.streaming.ingest`)."""
