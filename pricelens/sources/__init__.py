"""Readers and writers: declared-schema table scans, bar ingestion, sinks."""
