"""Generic DataFrame operators used by the sales jobs; each takes column names, not a fixed table."""
