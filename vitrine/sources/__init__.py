"""Readers and writers: the raw-table registry, CSV in the export dialect."""

from vitrine.sources.tables import RAW_TABLES, load_catalog, read_table

__all__ = ["RAW_TABLES", "load_catalog", "read_table"]
