"""Target names and their mapping onto Spark identifiers."""

import pytest

from stepline.naming import NameMap, sql_string, target_name_problem
from stepline.sources import bind_sources, effective_alias


@pytest.mark.parametrize("kind,name,ok", [
    ("temporary_view", "v", True),
    ("temporary_view", "a.b", False),
    ("temporary_view", "", False),
    ("table", "main.silver.t", True),
    ("materialized_view", "main.silver.t", True),
    ("table", "t", False),
    ("table", "a.b", False),
    ("table", "a..c", False),
    ("table", "a.b.c.d", False),
    ("TABLE", "a.b.c", True),
    (None, "a.b.c", True),
    ("table", None, False),
])
def test_target_name_rules(kind, name, ok):
    assert (target_name_problem(kind, name) is None) == ok


def test_name_map_renames_catalog_and_prefixes_schema():
    names = NameMap(catalogs={"main": "spark_catalog"}, schema_prefix="r1_")
    assert names.table("Main.Silver.My_Table") == "`spark_catalog`.`r1_silver`.`my_table`"
    assert names.table("other.s.t") == "`other`.`r1_s`.`t`"
    with pytest.raises(ValueError):
        names.table("s.t")


def test_sql_string_keeps_text_byte_for_byte(spark):
    # Made-up text for the test: quotes, a backslash and non-ASCII letters.
    text = "it's a \\ test — ünïcode"
    assert spark.sql(f"SELECT {sql_string(text)} AS s").first().s == text


def test_null_alias_binds_as_df_and_repeats_are_refused(spark):
    df = spark.range(3)
    bound = bind_sources([{"fully_qualified_name": "x", "alias": None}], lambda name: df)
    assert list(bound) == ["df"] and effective_alias(None) == "df"
    with pytest.raises(ValueError):
        bind_sources([{"fully_qualified_name": "x", "alias": None}, {"fully_qualified_name": "y", "alias": "df"}], lambda n: df)
    assert bind_sources(None, lambda n: df) == {}
