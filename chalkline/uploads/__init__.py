"""Ingest result files uploaded by schools, which may have inconsistent headers or malformed quoting."""
