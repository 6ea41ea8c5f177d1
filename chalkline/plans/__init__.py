"""Batch jobs that publish tables: full builds, exports and incremental loads."""
