"""Incremental jobs over observation files as they land."""
