import pytest

from stepline.workspace import Workspace


def test_registering_a_base_table_leaves_a_table_of_that_name_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_apart")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_apart.feed")
    spark.range(5).write.parquet(str(tmp_path / "other"))
    ws = Workspace(spark, root=str(tmp_path / "root"))
    ws.register_base_table("main.kept_apart.feed", str(tmp_path / "other"))
    assert ws.table("main.kept_apart.feed").count() == 5
    assert spark.read.table("kept_apart.feed").count() == 3
    spark.sql("DROP DATABASE kept_apart CASCADE")


def test_a_trailing_space_makes_another_name(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "feed"))
    ws = Workspace(spark, root=str(tmp_path / "root"))
    ws.register_base_table("main.landing.b1", str(tmp_path / "feed"))
    assert ws.names.table("main.landing.b1 ") != ws.names.table("main.landing.b1")
    assert not ws.is_base_table("main.landing.b1 ")
    with pytest.raises(Exception, match="b1 "):
        ws.table("main.landing.b1 ").count()
