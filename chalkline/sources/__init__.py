"""Data I/O: declared schemas, CSV, JSON documents and published tables."""
