"""Physical plans keep the properties that matter on large feeds."""

import os

from pyspark.sql import functions as F

from stepline.operators import keys, transforms


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def left(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "source_left.parquet"))


def right(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "source_right.parquet"))


def test_key_counts_aggregate_map_side_and_read_only_the_key(spark):
    plan = plan_of(transforms.key_counts(left(spark), "col1"))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "ReadSchema: struct<col1:bigint>" in plan


def test_hot_key_of_a_key_match_is_split(spark, tmp_path):
    path = str(tmp_path / "skewed")
    rows = spark.range(0, 400_000, 1, 8).selectExpr("IF(id % 2 = 0, 1, id) AS col1", "sha2(string(id), 256) AS note")
    rows.write.parquet(path)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        matched = transforms.keep_matching_keys(spark.read.parquet(path), spark.range(100).selectExpr("id AS col1"), "col1")
        assert len(matched.collect()) == 200_050
        assert "skew=true" in matched._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeats_on_the_right_of_a_key_match_go_before_the_join(spark):
    right = spark.range(0, 50_000, 1, 8).selectExpr("IF(id % 2 = 0, 1, id) AS col1")
    counted = right.groupBy("col1").count().where("count > 1")
    assert counted.count() == 1
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matched = transforms.keep_matching_keys(spark.range(10).selectExpr("id AS col1"), right, "col1")
        assert sorted(r.col1 for r in matched.collect()) == [1, 3, 5, 7, 9]
        joined = plan_of(matched).split("SortMergeJoin", 1)[1]
        # One exchange for each side of the join, and one below that for removing repeats.
        assert joined.split("Initial Plan")[0].count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_keys_use_a_bounded_sort_and_a_columnless_count(spark):
    plan = plan_of(keys.top_keys(left(spark), "col1", 20))
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "ReadSchema: struct<>" in plan


def test_union_tags_are_constants_and_filters_reach_both_scans(spark):
    union = transforms.tagged_union(left(spark), right(spark), ("foo_column", "l"), ("bar_column", "r"))
    plan = plan_of(union.where(F.col("col2") >= 0).groupBy("col1").count())
    assert plan.count("GreaterThanOrEqual(col2,0)") == 2
