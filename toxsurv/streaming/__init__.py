"""Incremental jobs over extract files as they land."""
