"""Readers and writers: declared raw schemas, typed ingest, CSV, JDBC, model archive."""
