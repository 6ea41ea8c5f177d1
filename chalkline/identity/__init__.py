"""Entity resolution for roster records that refer to the same child."""
