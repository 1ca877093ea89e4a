"""Validity intervals against a plain walk through each key's events; all rows are made up."""

import random
from itertools import groupby

import pytest

from stepline.operators.history import value_history

SCHEMA = "k BIGINT, at TIMESTAMP, v BIGINT, note STRING, landed TIMESTAMP, extra INT"


def walked(rows):
    def rank(row):
        return (row[4], *((x is not None, x if x is not None else "") for x in row[2:4]))

    out = set()
    known = sorted((r for r in rows if r[0] is not None), key=lambda r: r[:2])
    latest = [max(same, key=rank) for _, same in ((k, list(g)) for k, g in groupby(known, key=lambda r: r[:2]))]
    for key, events in groupby(latest, key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(events, key=lambda r: r[2:4])]
        for run, after in zip(runs, [*runs[1:], None]):
            out.add((key, run[0][1], after[0][1] if after else None, *run[0][2:4], len(run)))
    return out


@pytest.mark.parametrize("spread_over", [1, 5, 64])
def test_history_equals_a_walk_through_the_events(spark, spread_over):
    import datetime as dt

    draw = random.Random(1)
    start = dt.datetime(2026, 1, 1)

    def row(key):
        at = start + dt.timedelta(minutes=draw.randrange(300))
        return (key, at, draw.choice([None, 1, 2]), draw.choice([None, None, "", "é"]), at + dt.timedelta(hours=draw.randrange(3)), 0)

    rows = [row(7) for _ in range(900)] + [row(draw.choice([None, 1, 2, 3])) for _ in range(200)]
    rows += rows[:100]
    draw.shuffle(rows)
    found = value_history(spark.createDataFrame(rows, SCHEMA).repartition(5), "k", "at", ["v", "note"], "landed", spread_over)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == walked(rows)


def test_no_rows_have_no_history(spark):
    assert value_history(spark.createDataFrame([], SCHEMA), "k", "at", ["v"], "landed").count() == 0
