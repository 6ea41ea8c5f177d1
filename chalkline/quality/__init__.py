"""Data quality checks, violation reports, quarantine and reconciliation."""
