"""Readers for text files, line tables and Parquet tables, in batch and as streams."""

from linetally.sources.text import LINE_TABLE_SCHEMA, landed_files, read_table, scan_text_lines

__all__ = ["LINE_TABLE_SCHEMA", "landed_files", "read_table", "scan_text_lines"]
