"""History specifications of the three tracked entities and the runs that
maintain them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import generations as gen
from tidewater.operators.scd2 import (HistorySpec, apply_batch, empty_history,
                                      load_index, replay_batches)

CUSTOMER_HISTORY = HistorySpec(
    keys=("CUSTOMER_NUMBER",),
    tracked=("CUSTOMER_NAME", "CONTACT_LAST_NAME", "CONTACT_FIRST_NAME", "PHONE",
             "ADDRESS_LINE_1", "ADDRESS_LINE_2", "CITY", "STATE", "POSTAL_CODE",
             "COUNTRY", "SALES_REP_EMPLOYEE_NUMBER", "CREDIT_LIMIT"),
    carried=("REGION", "IS_MISSING_PHONE", "IS_MISSING_CREDIT_LIMIT",
             "_LOADED_AT", "_SOURCE_TABLE"))

PRODUCT_HISTORY = HistorySpec(
    keys=("PRODUCT_CODE",),
    tracked=("PRODUCT_NAME", "PRODUCT_LINE", "PRODUCT_SCALE", "PRODUCT_VENDOR",
             "PRODUCT_DESCRIPTION", "QUANTITY_IN_STOCK", "BUY_PRICE", "MSRP"),
    carried=("PROFIT_MARGIN_PCT", "STOCK_STATUS", "_LOADED_AT", "_SOURCE_TABLE"))

EMPLOYEE_HISTORY = HistorySpec(
    keys=("EMPLOYEE_NUMBER",),
    tracked=("LAST_NAME", "FIRST_NAME", "EMAIL", "PHONE_EXTENSION", "JOB_TITLE",
             "IS_SALES_ROLE", "OFFICE_CODE", "MANAGER_EMPLOYEE_NUMBER"),
    carried=("_LOADED_AT", "_SOURCE_TABLE"))

LOADED = "_LOADED_AT"


def load_times(bronze: DataFrame) -> list[dt.datetime]:
    """Distinct extract times in UTC, oldest first (one value per extract).

    They leave Spark as microseconds: as local times, the two hours around an
    autumn clock change would be the same.
    """
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    times = bronze.select(F.unix_micros(LOADED).alias("t")).where("t is not null").distinct()
    return [epoch + dt.timedelta(microseconds=r["t"]) for r in times.orderBy("t").collect()]


def run_label(t: dt.datetime) -> str:
    """Generation label of a run: its time, sortable as text."""
    return t.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def replay_history(spark: SparkSession, bronze_all_loads: DataFrame,
                   clean: Callable[[DataFrame], DataFrame], spec: HistorySpec) -> DataFrame:
    """History after every extract, in one pass (backfill path).

    ``clean`` turns bronze rows into one cleaned row per key and load.
    """
    loads = load_index(spark, load_times(bronze_all_loads))
    return replay_batches(clean(bronze_all_loads), spec, LOADED, loads)


def run_snapshots(spark: SparkSession, bronze_all_loads: DataFrame,
                  clean: Callable[[DataFrame], DataFrame], spec: HistorySpec,
                  store: str) -> DataFrame:
    """Apply every extract in load order, one run per extract, each run
    writing the whole history as a new generation in ``store``.

    Runs at or before the newest stored generation are skipped, so repeating
    a run (or resuming after a stop) changes nothing.  Returns the newest
    generation.
    """
    for t in load_times(bronze_all_loads):
        snapshot_run(spark, bronze_all_loads, clean, spec, store, t)
    latest = gen.latest_generation(spark, store)
    if latest is None:
        return empty_history(spark, clean(bronze_all_loads), spec)
    return gen.read_generation(spark, store, latest)


def snapshot_run(spark: SparkSession, bronze_all_loads: DataFrame,
                 clean: Callable[[DataFrame], DataFrame], spec: HistorySpec,
                 store: str, run_ts: dt.datetime) -> bool:
    """One run at ``run_ts`` using the extract delivered at that time.

    Returns False (and writes nothing) when the run was already applied.
    """
    label = run_label(run_ts)
    latest = gen.latest_generation(spark, store)
    if latest is not None and latest >= label:
        return False
    batch = clean(bronze_all_loads.where(F.col(LOADED) == F.lit(run_ts)))
    if latest is None:
        history = empty_history(spark, batch, spec)
    else:
        history = gen.read_generation(spark, store, latest)
    gen.write_generation(apply_batch(history, batch, spec, run_ts), store, label)
    return True
