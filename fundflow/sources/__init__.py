"""Readers, schemas, raw-line parsing and file sinks."""
