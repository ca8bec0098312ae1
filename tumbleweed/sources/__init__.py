"""Declared-schema readers for tables and streams."""

from tumbleweed.sources.readers import (
    read_line_stream,
    read_stream,
    read_table,
    stamp_arrival,
    table_path,
)

__all__ = ["read_line_stream", "read_stream", "read_table", "stamp_arrival", "table_path"]
