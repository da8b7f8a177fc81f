"""Readers of tables, export files, archives and image databases; writers of outputs."""
