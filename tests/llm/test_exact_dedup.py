import hashlib
import re

from stepline.llm.exact_dedup import directory, exact_duplicates, settled_in_buckets
from tests.llm.rows import ODD_TEXTS, prose, table


def expected(rows):
    groups = {}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    return {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()
    }


def test_matches_grouping_by_hand(spark):
    texts = ODD_TEXTS + ["a copy of\tone"] * 40 + ["a copy of one"] * 3 + [prose(i % 7, 30) for i in range(20)]
    rows = exact_duplicates(table(spark, texts, 100)).drop("bucket").collect()
    assert len(rows) == len(texts)
    assert {tuple(r) for r in rows} == expected(enumerate(texts, 100))


def test_crowded_and_split_buckets_give_the_same_groups(spark):
    texts = ["many  copies"] * 60 + ["many copies", "", None] + [prose(i % 150, 12) for i in range(400)]
    rows = exact_duplicates(table(spark, texts), capacity=10, crowd=20).collect()
    assert len(rows) == len(texts)
    assert {tuple(r)[:5] for r in rows} == expected(enumerate(texts))
    assert {r.doc_id for r in rows if r.bucket is None} == set(range(61))
    assert len({r.bucket for r in rows}) > 20


def test_texts_meet_only_in_their_bucket(spark):
    texts = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (3, "b", 5)], "id long, normal string, hash long")
    slots = spark.createDataFrame([(0, 0)], "slot long, bucket long")
    found = {r.id: (r.keep_id, r.group_size) for r in settled_in_buckets(texts, slots, 1).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 3: (3, 1)}  # equal hashes, different bytes
    assert settled_in_buckets(texts, slots.where("slot > 0"), 1).count() == 0


def test_empty_table_gives_no_rows(spark):
    assert exact_duplicates(table(spark, ["a"]).where("doc_id < 0")).count() == 0


def test_no_group_without_ids_is_lost(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b")], "doc_id long, text string")
    found = exact_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 0, True), (3, 3, True)]


def test_overfull_buckets_are_split(spark):
    even = spark.range(4000).selectExpr("xxhash64(id) AS hash")
    crowded = spark.range(1000).selectExpr("shiftrightunsigned(xxhash64(id), 3) AS hash")
    entries = even.union(crowded)
    slots, depth = directory(entries, capacity=500)
    by_slot = {r.slot: r for r in slots.collect()}
    sizes = {}
    for r in entries.selectExpr(f"shiftrightunsigned(hash, {64 - depth}) AS slot").collect():
        found = by_slot[r.slot]
        assert found.bucket == r.slot >> (depth - found.depth) << (depth - found.depth)
        sizes[found.bucket, found.depth] = sizes.get((found.bucket, found.depth), 0) + 1
    assert len({d for _, d in sizes}) > 1
    assert all(n <= 500 for (_, d), n in sizes.items() if d < depth)
