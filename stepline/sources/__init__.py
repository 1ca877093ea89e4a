"""Configured sources: catalog reads, alias binding and table loads."""

from stepline.sources.catalog import (
    DEFAULT_ALIAS,
    bind_sources,
    describe_columns,
    effective_alias,
    overwrite_table,
    read_table,
    table_comment,
    table_properties,
)

__all__ = [
    "DEFAULT_ALIAS",
    "bind_sources",
    "describe_columns",
    "effective_alias",
    "overwrite_table",
    "read_table",
    "table_comment",
    "table_properties",
]
