"""Readers for stored tables and landed vendor files, and table writers."""

from barworks.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
