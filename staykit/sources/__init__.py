"""Readers for the lodging tables, batch and streaming."""

from staykit.sources.tables import read_stream, read_table, read_tables

__all__ = ["read_stream", "read_table", "read_tables"]
