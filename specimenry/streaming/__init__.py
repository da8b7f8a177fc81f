"""Incremental processing of newly dropped export files."""
