"""Readers and writers: declared-schema table scans, curated YAML ingest and sinks."""
