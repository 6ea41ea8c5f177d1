"""Privacy controls: row-level access, small-cell suppression and pseudonymization."""
