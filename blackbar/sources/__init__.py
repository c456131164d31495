"""Readers for the input tables, each with a declared schema."""

from blackbar.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
