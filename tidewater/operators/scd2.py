"""Type-2 history (slowly changing dimensions) over full extracts.

A history row is one version of an entity: its tracked values, carried
values from the batch row that opened it, and a half-open validity interval
``[SCD_VALID_FROM, SCD_VALID_TO)`` whose end is NULL while the version is
open.  At run time T, with a complete batch of the entity:

* a key without an open version opens one from T;
* an open version whose tracked values differ (NULLs equal) closes at T and a
  new version opens at T;
* an open version whose key is missing from the batch closes at T;
* otherwise nothing changes, carried columns included.

``apply_batch`` performs one run (a full outer join of open versions with the
batch, one shuffle).  ``replay_batches`` computes the history that applying
every batch in load order would produce, in a single windowed pass; it is the
backfill path and gives the same rows as running ``apply_batch`` per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.keys import time_text, version_key

VALID_FROM = "SCD_VALID_FROM"
VALID_TO = "SCD_VALID_TO"
UPDATED_AT = "SCD_UPDATED_AT"
SCD_ID = "SCD_ID"
SCD_COLUMNS = [SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO]


@dataclass(frozen=True)
class HistorySpec:
    """What to track for one entity."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...]

    @property
    def value_columns(self) -> list[str]:
        return list(self.keys) + list(self.tracked) + list(self.carried)

    @property
    def columns(self) -> list[str]:
        return self.value_columns + SCD_COLUMNS


def scd_id(keys: Sequence[str], at: Column) -> Column:
    """Version id: MD5 of the key text and the run time, separated by ``|``."""
    parts = [F.col(k).cast("string") for k in keys] + [time_text(at)]
    return F.md5(F.concat_ws("|", *parts))


def _tracked_equal(spec: HistorySpec, left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in spec.tracked:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _open_rows(batch: DataFrame, spec: HistorySpec, at: Column) -> DataFrame:
    return batch.select(
        *spec.value_columns,
        scd_id(spec.keys, at).alias(SCD_ID),
        at.alias(UPDATED_AT), at.alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO))


def empty_history(spark: SparkSession, batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """A history with no versions and the right schema."""
    return _open_rows(batch, spec, F.lit(None).cast("timestamp")).limit(0)


def apply_batch(history: DataFrame, batch: DataFrame, spec: HistorySpec,
                run_ts: dt.datetime) -> DataFrame:
    """One snapshot run at ``run_ts`` against a complete batch (unique keys)."""
    at = F.lit(run_ts).cast("timestamp")
    closed = history.where(F.col(VALID_TO).isNotNull()).select(*spec.columns)
    open_ = history.where(F.col(VALID_TO).isNull())
    old = open_.select(*spec.keys, F.struct(*spec.columns).alias("o"))
    new = _open_rows(batch, spec, at).select(
        *spec.keys, F.struct(*spec.columns).alias("b"))
    j = old.join(new, list(spec.keys), "full_outer")
    has_old, has_new = F.col("o").isNotNull(), F.col("b").isNotNull()
    changed = has_old & has_new & ~_tracked_equal(spec, "o", "b")
    ended = F.col("o").withField(VALID_TO, at)
    old_out = F.when(has_old & (~has_new | changed), ended).when(has_old, F.col("o"))
    new_out = F.when(has_new & (~has_old | changed), F.col("b"))
    rows = j.select(F.explode(F.filter(F.array(old_out, new_out),
                                       lambda x: x.isNotNull())).alias("v"))
    return closed.unionByName(rows.select("v.*"))


def load_index(spark: SparkSession, load_times: Sequence[dt.datetime]) -> DataFrame:
    """A small table of loads in order: time, position and the next load."""
    ordered = sorted(set(load_times))
    rows = [(t, i, ordered[i + 1] if i + 1 < len(ordered) else None)
            for i, t in enumerate(ordered)]
    return spark.createDataFrame(
        rows, "__load timestamp, __idx int, __next timestamp")


def replay_batches(batches: DataFrame, spec: HistorySpec, load_col: str,
                   loads: DataFrame) -> DataFrame:
    """History after applying every load in order, computed in one pass.

    ``batches`` holds one cleaned row per key and load (column ``load_col``);
    ``loads`` comes from :func:`load_index` and lists every load, including
    loads where a key is absent.  Presence in consecutive loads with equal
    tracked values continues a version; a change or a gap opens a new one.
    """
    # The load list has one row per extract, so broadcasting it is bounded.
    b = batches.join(F.broadcast(loads), F.col(load_col) == F.col("__load"))
    w = Window.partitionBy(*spec.keys).orderBy("__idx")
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in spec.tracked])
    b = b.withColumn("__prev", prev).withColumn("__prev_idx", F.lag("__idx").over(w))
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    b = b.withColumn(
        "__opens", F.col("__prev_idx").isNull()
        | (F.col("__prev_idx") != F.col("__idx") - 1) | ~same)
    next_idx = F.lead("__idx").over(w)
    next_opens = F.lead("__opens").over(w)
    continues = (next_idx == F.col("__idx") + 1) & ~next_opens
    b = b.withColumn("__continues", F.coalesce(continues, F.lit(False)))
    # The version ends at the next load after its last row: either the load
    # where the key reopens with new values, or the first load without it.
    fwd = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    end = F.first(F.when(~F.col("__continues"), F.struct(F.col("__next").alias("t"))),
                  ignorenulls=True).over(fwd)
    b = b.withColumn("__end", end)
    at = F.col(load_col)
    return b.where("__opens").select(
        *spec.value_columns,
        scd_id(spec.keys, at).alias(SCD_ID),
        at.alias(UPDATED_AT), at.alias(VALID_FROM),
        F.col("__end.t").alias(VALID_TO))


def validity(history: DataFrame, keys: Sequence[str], open_end: dt.datetime) -> DataFrame:
    """Dimension validity: ``VALID_FROM``, ``VALID_TO`` (far future while
    open), ``IS_CURRENT`` and ``VERSION_NUMBER`` (1 for the first version)."""
    w = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return history.withColumns({
        "VALID_FROM": F.col(VALID_FROM),
        "VALID_TO": F.coalesce(F.col(VALID_TO), F.lit(open_end).cast("timestamp")),
        "IS_CURRENT": F.col(VALID_TO).isNull(),
        "VERSION_NUMBER": F.row_number().over(w),
    })


def dimension_key(keys: Sequence[str]) -> Column:
    """Surrogate key of a version: MD5 of business key, ``-`` and start."""
    return version_key(list(keys), VALID_FROM)
