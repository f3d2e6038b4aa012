"""Type-2 history: the incremental run, the one-pass replay, and the
properties every history must keep."""

from __future__ import annotations

import datetime as dt
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.scd2 import (HistorySpec, apply_batch, empty_history, load_index,
                                      replay_batches)
from tidewater.plans.history import load_times, run_label

SPEC = HistorySpec(keys=("K",), tracked=("A", "B"), carried=("_LOADED_AT",))
SCHEMA = "K long, A string, B long, _LOADED_AT timestamp"
T = [dt.datetime(2024, m, 1, 2, 0, 0) for m in range(1, 7)]


def batches_df(spark, batches):
    rows = [(k, a, b, T[i]) for i, batch in enumerate(batches) for k, (a, b) in batch.items()]
    return spark.createDataFrame(rows, SCHEMA)


def run_incremental(spark, batches):
    all_rows = batches_df(spark, batches)
    history = empty_history(spark, all_rows, SPEC)
    for i in range(len(batches)):
        batch = all_rows.where(F.col("_LOADED_AT") == F.lit(T[i]))
        history = apply_batch(history, batch, SPEC, T[i]).cache()
    return history


def rows(df):
    return sorted((tuple(r) for r in df.select(*SPEC.columns).collect()), key=repr)


def test_three_batches(spark):
    batches = [
        {1: ("a", 1), 2: ("b", 2), 3: ("c", None)},
        {1: ("a", 1), 2: ("b", 3), 3: ("c", 5)},      # 2 and 3 change (NULL to value counts)
        {1: ("a", 1), 3: ("c", 5), 4: ("d", 4)},      # 2 deleted, 4 new
        {1: ("a", 1), 2: ("b", 3), 3: ("c", 5), 4: ("d", 4)},  # 2 returns unchanged
    ]
    h = run_incremental(spark, batches)
    got = {(r.K, r.SCD_VALID_FROM, r.SCD_VALID_TO) for r in h.collect()}
    assert got == {
        (1, T[0], None),
        (2, T[0], T[1]), (2, T[1], T[2]), (2, T[3], None),
        (3, T[0], T[1]), (3, T[1], None),
        (4, T[2], None),
    }
    loads = load_index(spark, T[:4])
    assert rows(replay_batches(batches_df(spark, batches), SPEC, "_LOADED_AT", loads)) == rows(h)


def test_repeating_a_batch_changes_nothing(spark):
    batches = [{1: ("a", 1), 2: ("b", None)}]
    h1 = run_incremental(spark, batches)
    again = apply_batch(h1, batches_df(spark, batches), SPEC, T[0])
    assert rows(again) == rows(h1)


def test_only_carried_columns_differ_gives_no_version(spark):
    rows_ = [(1, "a", 1, T[0]), (1, "a", 1, T[1])]
    b = spark.createDataFrame(rows_, SCHEMA)
    h = apply_batch(empty_history(spark, b, SPEC), b.where(F.col("_LOADED_AT") == T[0]), SPEC, T[0])
    h = apply_batch(h, b.where(F.col("_LOADED_AT") == T[1]), SPEC, T[1])
    r = h.collect()
    assert len(r) == 1 and r[0]._LOADED_AT == T[0] and r[0].SCD_VALID_TO is None


batch_strategy = st.lists(
    st.dictionaries(st.integers(1, 4), st.tuples(st.sampled_from(["x", "y", None]),
                                                 st.sampled_from([1, 2, None])), max_size=4),
    min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=batch_strategy)
def test_replay_equals_incremental_and_keeps_invariants(spark, batches):
    h = run_incremental(spark, batches)
    loads = load_index(spark, T[:len(batches)])
    replayed = replay_batches(batches_df(spark, batches), SPEC, "_LOADED_AT", loads)
    assert rows(replayed) == rows(h)
    got = h.collect()
    by_key: dict[int, list] = {}
    for r in got:
        by_key.setdefault(r.K, []).append(r)
    last = batches[-1]
    for k, versions in by_key.items():
        versions.sort(key=lambda r: r.SCD_VALID_FROM)
        open_ = [v for v in versions if v.SCD_VALID_TO is None]
        assert len(open_) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a.SCD_VALID_TO is not None and a.SCD_VALID_TO <= b.SCD_VALID_FROM
        if k in last:
            assert len(open_) == 1 and (open_[0].A, open_[0].B) == last[k]
        else:
            assert not open_


def test_loads_around_an_autumn_clock_change_stay_apart(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        bronze = spark.range(2).select(F.timestamp_micros(
            F.lit(1_729_989_000_000_000) + F.col("id") * 3_600_000_000).alias("_LOADED_AT"))
        loads = load_times(bronze)  # both are 02:30 in Berlin
        assert [run_label(t)[:13] for t in loads] == ["20241027T0030", "20241027T0130"]
        assert load_index(spark, loads).join(
            bronze, F.col("__load") == F.col("_LOADED_AT")).count() == 2
        assert all(bronze.where(F.col("_LOADED_AT") == F.lit(t)).count() == 1 for t in loads)
    finally:
        monkeypatch.undo()
        time.tzset()
