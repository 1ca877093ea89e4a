"""Loading a table by name and reading catalog metadata back."""

from stepline.sources import describe_columns, overwrite_table, table_comment
from stepline.workspace import Workspace


def test_overwrite_replaces_rows_and_schema(spark):
    ws = Workspace.fresh(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, s STRING")
    second = spark.createDataFrame([(True,), (None,), (None,)], "flag BOOLEAN")
    overwrite_table(ws, "main.landing.t", first, comment="first load")
    reader = ws.table("main.landing.t")
    got = overwrite_table(ws, "main.landing.t", second)
    assert got.columns == ["flag"] and got.count() == 3
    assert reader.count() == 2
    ident = ws.names.table("main.landing.t")
    assert [c["name"] for c in describe_columns(spark, ident)] == ["flag"]
    assert table_comment(spark, ident) in ("", None)


def test_same_schema_reload_keeps_one_catalog_entry(spark):
    ws = Workspace.fresh(spark)
    rows = spark.createDataFrame([(1,)], "k BIGINT")
    overwrite_table(ws, "main.landing.same", rows, comment="v1")
    overwrite_table(ws, "main.landing.same", rows.union(rows), comment="v2")
    ident = ws.names.table("main.landing.same")
    assert ws.table("main.landing.same").count() == 2
    assert table_comment(spark, ident) == "v2"
