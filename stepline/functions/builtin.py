"""The transformations config can call out of the box.

The ids, argument names, alias names and output column names below are part
of the config format and must stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepline.functions.registry import current_context, register
from stepline.operators import transforms


@register(
    sources=("df1", "df2"),
    description="Tags df1 with foo_column and df2 with bar_column, then unions by name",
    constants=("foo", "bar"),
)
def dummy_transformation(source_dfs: dict[str, DataFrame], foo, bar) -> DataFrame:
    """Tagged union: ``foo_column`` on df1 rows, ``bar_column`` on df2 rows."""
    return transforms.tagged_union(source_dfs["df1"], source_dfs["df2"], ("foo_column", foo), ("bar_column", bar))


@register(sources=("df",), description="Returns df unchanged")
def donothing_transformation(source_dfs: dict[str, DataFrame]) -> DataFrame:
    """The source bound as ``df``, unchanged; used to copy a dataset or attach rules."""
    return source_dfs["df"]


@register(sources=("df",), description="Row count per key of df")
def with_primary_key_counts(source_dfs: dict[str, DataFrame], primary_key_column) -> DataFrame:
    """Rows per key: the key column(s) plus ``count``; a string or a list of keys."""
    return transforms.key_counts(source_dfs["df"], primary_key_column)


@register(sources=("df1", "df2"), description="Rows of df1 whose key value occurs in df2")
def keep_matching_keys(source_dfs: dict[str, DataFrame], key) -> DataFrame:
    """df1 rows whose ``key`` occurs in df2 (a semi join; NULL never matches)."""
    return transforms.keep_matching_keys(source_dfs["df1"], source_dfs["df2"], key)


@register(sources=(), description="Reads a table as a stream")
def stream_table(source_dfs: dict[str, DataFrame], table) -> DataFrame:
    """The table named ``table`` read as a stream of the files that land in it."""
    return current_context().read_stream(table)


@register(sources=("df",), description="Adds or replaces a constant column", constants=("value",))
def add_constant(source_dfs: dict[str, DataFrame], column_name, value) -> DataFrame:
    """df with ``column_name`` set to ``value``; the JSON type of the value is kept."""
    return transforms.with_literal_column(source_dfs["df"], column_name, value)
