"""Reading configured sources and (re)loading tables by name.

A configured source is a table or view name plus the alias a transformation
sees it by.  Reads are plain batch ``spark.read.table`` calls, so Catalyst
prunes columns and pushes filters of later steps into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stepline.workspace import Workspace

DEFAULT_ALIAS = "df"


def read_table(spark: SparkSession, identifier: str) -> DataFrame:
    """Full batch read of a catalog table or view, rows and types unchanged."""
    return spark.read.table(identifier)


def effective_alias(alias: str | None) -> str:
    """The alias a source is bound to; a missing alias means ``df``."""
    return DEFAULT_ALIAS if alias is None else alias


def bind_sources(
    sources: Iterable[Mapping[str, str | None]] | None,
    resolve: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Bind each source entry to its alias, reading one table per alias.

    ``resolve`` turns a config name into a DataFrame.  A NULL alias binds as
    ``df``; two entries with the same alias are an error, since one would
    silently hide the other.  A NULL or empty list binds nothing.
    """
    bound: dict[str, DataFrame] = {}
    for entry in sources or []:
        if entry is None:
            continue
        alias = effective_alias(entry.get("alias"))
        if alias in bound:
            raise ValueError(f"source alias {alias!r} is used twice in one step")
        name = entry.get("fully_qualified_name")
        if name is None:
            raise ValueError(f"source bound as {alias!r} has no table name")
        bound[alias] = resolve(name)
    return bound


def overwrite_table(ws: Workspace, name: str, df: DataFrame, comment: str | None = None) -> DataFrame:
    """Load ``df`` into table ``name``, replacing its rows and, if it differs, its schema.

    The rows go to a fresh folder first; readers keep seeing the previous
    contents until the table is pointed at the new folder.  Returns the table
    as read back by name.
    """
    from stepline.targets.publishing import write_and_swap

    write_and_swap(ws, name, df, comment=comment)
    return ws.table(name)


def describe_columns(spark: SparkSession, identifier: str) -> list[dict]:
    """Column names, types, comments and nullability as the catalog stores them."""
    cols = spark.catalog.listColumns(identifier)
    return [
        {"name": c.name, "type": c.dataType, "comment": c.description, "nullable": c.nullable}
        for c in cols
    ]


def described(spark: SparkSession, identifier: str, entry: str) -> str | None:
    """One entry of what the catalog says about a table, such as its Comment or Location."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier}").collect()
    return next((row.data_type for row in rows if row.col_name == entry), None)


def table_comment(spark: SparkSession, identifier: str) -> str | None:
    return described(spark, identifier, "Comment")


def table_properties(spark: SparkSession, identifier: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()
    return {r.key: r.value for r in rows}
