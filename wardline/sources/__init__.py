"""Readers and writers for hospital tables and change-request logs."""

from wardline.sources.tables import read_table, read_tables, register_views, table_path
from wardline.sources.sinks import export_json, write_table

__all__ = ["read_table", "read_tables", "register_views", "table_path", "export_json", "write_table"]
