"""Audit logic implemented as DataFrame transformations. Nothing here writes to a table."""
