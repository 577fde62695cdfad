"""Readers and writers: source tables, CSV staging and export, the order feed."""

from shoplens.sources.tables import read_source, SourceTables

__all__ = ["read_source", "SourceTables"]
