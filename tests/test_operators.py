"""General operators on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.aggregates import nearest_rank_percentiles, running_total
from tidewater.operators.dedupe import latest_per_key
from tidewater.operators.hierarchy import resolve_chains
from tidewater.operators.release import column_tags, restrict_by_tags


def test_latest_per_key_ignores_input_order(spark):
    rows = [(1, 5, "a", None), (1, 5, "b", None), (1, 5, "b", 2), (1, 4, "z", 9), (2, 1, None, 1)]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, "k long, t long, a string, b long").repartition(3)
        got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").collect())
        assert got == [(1, 5, "b", 2), (2, 1, None, 1)]


def test_resolve_chains_ok_broken_and_cycle(spark):
    # Made-up reporting lines: 1 is the top, 5 points at a missing manager,
    # 6 and 7 manage each other, 8 reports into that loop.
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 2), (5, 99), (6, 7), (7, 6), (8, 6)],
                                "e long, m long")
    got = {r.e: (r.TOP, r.DEPTH, list(r.PATH), r.CHAIN_STATUS)
           for r in resolve_chains(emp, "e", "m").collect()}
    assert got == {
        1: (1, 0, [1], "OK"), 2: (1, 1, [2, 1], "OK"), 3: (1, 2, [3, 2, 1], "OK"),
        5: (5, 0, [5], "BROKEN"), 6: (None, None, [6, 7], "CYCLE"),
        7: (None, None, [7, 6], "CYCLE"), 8: (None, None, [8, 6, 7], "CYCLE"),
    }


def test_running_total_matches_plain_window(spark):
    rows = [(1 if i % 3 else 2, i // 4, i, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "c long, d long, n long, v double")
    got = running_total(df, ["c"], ["d", "n"], "v", "cum", [F.col("d"), F.floor(F.col("n") / 16)])
    expected = {}
    for c in (1, 2):
        total = 0.0
        for r in sorted((r for r in rows if r[0] == c), key=lambda r: (r[1], r[2])):
            total += r[3]
            expected[r[2]] = total
    assert {r.n: r.cum for r in got.collect()} == expected


def test_nearest_rank_percentiles(spark):
    df = spark.createDataFrame([("a", v) for v in range(1, 11)] + [("b", 7)], "g string, v int")
    got = {r.g: (r.N, r.p50, r.p90, r.p99) for r in
           nearest_rank_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    assert got == {"a": (10, 5, 9, 10), "b": (1, 7, 7, 7)}


def test_restrict_by_tags(spark):
    df = spark.createDataFrame([(1, "x", "y")], "id long, email string, title string")
    out = restrict_by_tags(df, {"email": ["pii"], "title": ["hr_data"]}, ["pii"])
    assert out.columns == ["id", "title"]
    assert column_tags(out) == {"id": [], "title": ["hr_data"]}
    with pytest.raises(ValueError):
        restrict_by_tags(df, {"missing": ["pii"]}, ["pii"])
