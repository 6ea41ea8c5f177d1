"""Descriptive analyses of students, schools and districts."""
