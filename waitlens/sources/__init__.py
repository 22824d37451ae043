"""Readers with declared schemas, and the writers for every export."""

from waitlens.sources.tables import read_table, table_exists, table_path

__all__ = ["read_table", "table_exists", "table_path"]
