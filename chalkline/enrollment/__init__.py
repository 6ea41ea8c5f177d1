"""Student enrollment history, derived from the student information system's change log."""
