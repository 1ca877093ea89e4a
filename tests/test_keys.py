"""Key profiling on small rows: ties, NULL keys and shares."""

from stepline.operators import keys, sketches

ROWS = [(5,), (5,), (3,), (3,), (9,), (None,), (None,), (None,), (1,)]


def test_top_keys_break_ties_by_smaller_key_and_count_nulls_in_the_share(spark):
    df = spark.createDataFrame(ROWS, "k BIGINT")
    got = [tuple(r) for r in keys.top_keys(df, "k", 3).orderBy("rank").collect()]
    assert got == [(1, 3, 2, 2 / 9), (2, 5, 2, 2 / 9), (3, 1, 1, 1 / 9)]


def test_duplicate_keys_include_the_null_group(spark):
    df = spark.createDataFrame(ROWS, "k BIGINT")
    got = {r.k: r["count"] for r in keys.duplicate_keys(df, "k").collect()}
    assert got == {5: 2, 3: 2, None: 3}


def test_uniqueness_summary_counts_the_null_group(spark):
    from stepline.operators.transforms import key_counts

    df = spark.createDataFrame(ROWS, "k BIGINT")
    row = keys.uniqueness_summary(key_counts(df, "k")).first()
    assert (row.distinct_keys, row.repeated_keys, row.passed) == (5, 3, False)


def test_heavy_keys_on_a_skewed_column(spark):
    # A third of the rows share one key, as a hot key in a feed would.
    data = [(7,)] * 400 + [(i,) for i in range(800)]
    df = spark.createDataFrame(data, "k BIGINT")
    got = {r.k: r.approx_count for r in sketches.heavy_keys(df, "k", 0.01).collect()}
    assert got == {7: 401.0}
