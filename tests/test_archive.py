"""Extracts compared, history audited and erased, refreshes repeated.

The people and values in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidewater import jobs
from tidewater.operators import generations as gen
from tidewater.plans import archive
from tidewater.plans.history import EMPLOYEE_HISTORY
from tidewater.plans.refresh import monthly_refresh, table_store
from tidewater.plans.settings import RUN_TS
from tidewater.plans.warehouse import Warehouse
from tidewater.session import new_work_dir, shuffles_freed
from tidewater.sources import extracts as src

JAN, FEB, MAR = [dt.datetime(2024, m, 1, 2, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]


def offices(spark, *rows):
    """Offices from (code, city, load time)."""
    return spark.createDataFrame(
        [(code, city, "1", "x", None, None, "USA", "1", None, at) for code, city, at in rows],
        src.OFFICES.schema)


def test_extract_changes_by_hand(spark):
    got = archive.extract_changes(spark, offices(
        spark, ("a", "Rome", JAN), ("b", "Oslo", JAN), ("b", "Oslo", JAN), ("c", None, JAN),
        ("a", "rome", FEB), ("c", None, FEB),
        ("a", "rome", MAR), ("b", "Oslo", MAR), ("c", "", MAR)), src.OFFICES)
    rows = [tuple(r)[2:] for r in got.orderBy("LOADED_AT").collect()]
    # keys, added, removed, changed: b leaves and returns; a and c change once each
    assert rows == [(3, 3, 0, 0), (2, 0, 1, 1), (3, 1, 0, 1)]


def test_a_key_with_several_rows_counts_by_its_greatest(spark):
    got = archive.extract_changes(spark, offices(
        spark, ("a", "Rome", JAN), ("a", "Bonn", JAN), ("a", "Rome", FEB), ("a", None, FEB)),
        src.OFFICES)
    assert [r.CHANGED for r in got.orderBy("LOADED_AT").collect()] == [0, 0]


def test_a_planted_difference_between_histories_is_one_row(spark, sample_dir):
    kept = Warehouse(spark, sample_dir).employee_history
    someone = kept.first()
    here = (F.col("EMPLOYEE_NUMBER") == someone.EMPLOYEE_NUMBER) & (
        F.col("SCD_VALID_FROM") == kept.agg(F.min("SCD_VALID_FROM")).scalar())
    planted = kept.withColumn("EMAIL", F.when(here, F.lit("other")).otherwise(F.col("EMAIL")))
    got = archive.compare_histories(kept, planted, EMPLOYEE_HISTORY, "employees")
    wrong = got.where(~F.col("MATCHES")).collect()
    assert got.count() == kept.count()
    assert [r.BUSINESS_KEY for r in wrong] == [str(someone.EMPLOYEE_NUMBER)]
    missing = archive.compare_histories(kept, kept.where(~here), EMPLOYEE_HISTORY, "employees")
    assert missing.where(~F.col("MATCHES")).count() == 1


def test_erasure_reaches_every_stored_copy_and_repeats(spark, sample_dir):
    work = new_work_dir(spark, "test-erasure")
    first = spark_rows(archive.erase_departed_customers(spark, sample_dir, work, RUN_TS))
    extracts = src.read_extracts(spark, sample_dir, src.CUSTOMERS)
    gone = archive.departed_customers(extracts)
    assert gone.count() > 0
    history = table_store(work, "snapshots", "customers_snapshot")
    stores = [(history, label) for label in gen.list_generations(spark, history)]
    dimension = table_store(work, "gold", "dim_customer_scd2")
    stores += [(dimension, label) for label in gen.list_generations(spark, dimension)]
    assert len(stores) == 7
    for store, label in stores:
        rows = gen.read_generation(spark, store, label).join(gone, "CUSTOMER_NUMBER", "left_semi")
        for c in archive.PERSONAL:
            assert c not in rows.columns or rows.where(F.col(c).isNotNull()).isEmpty()
    copy = spark.read.parquet(f"{work}/archive/src_customers.parquet")
    assert copy.count() == extracts.count()
    left = copy.join(gone, F.col("customerNumber") == F.col("CUSTOMER_NUMBER"), "left_semi")
    assert left.where("phone is not null or city is not null").isEmpty()
    assert archive.erase_in_warehouse(spark, work, gone) == []
    again = spark_rows(archive.erase_departed_customers(spark, sample_dir, work, RUN_TS))
    assert again == first


def test_a_stopped_rewrite_is_finished(spark):
    store = new_work_dir(spark, "test-rewrite")
    rows = spark.range(5)
    gen.write_generation(rows, store, "1")
    # As after a stop: the new copy of generation 2 is complete, the generation isn't.
    rows.where("id > 2").write.parquet(f"{store}/rewritten-2")
    rows.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        gen.generation_path(store, "2"))
    assert gen.list_generations(spark, store) == ["1"]
    assert gen.rewrite_generations(spark, store, lambda df: None) == ["2"]
    assert gen.read_current(spark, store).count() == 2


def test_sources_are_discovered(spark):
    folder = new_work_dir(spark, "test-sources")
    offices(spark, ("a", "Rome", JAN)).write.parquet(f"{folder}/src_offices.parquet")
    found = src.read_sources(spark, folder)
    assert found["src_offices"].count() == 1 and found["src_orders"].count() == 0
    assert found["src_orders"].columns == src.ORDERS.columns
    offices(spark).write.parquet(f"{folder}/src_suppliers.parquet")
    with pytest.raises(ValueError, match="src_suppliers"):
        src.read_sources(spark, folder)


def test_a_write_can_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        found = disk.getAllBlocks()
        return {name for i in range(found.size())
                if (name := found.apply(i).name()).startswith("shuffle_")}

    before, path = shuffled(), new_work_dir(spark, "test-shuffles") + "/sevenths"
    with shuffles_freed(spark):
        spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().write.parquet(path)
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.read.parquet(path).count() == 7


def test_the_last_refresh_reports_the_monthly_sales(spark, sample_dir):
    restated = jobs.result_restatements(spark, sample_dir)
    last = restated.where(F.col("REFRESH_DATE") == restated.agg(F.max("REFRESH_DATE")).scalar())
    sales = jobs.monthly_sales_by_product_line(spark, sample_dir).groupBy("MONTH").agg(
        F.sum("REVENUE").cast("decimal(18,2)").alias("REVENUE"),
        F.sum("PROFIT").cast("decimal(18,2)").alias("PROFIT"))
    assert spark_rows(last.where("REVENUE <> 0").select("MONTH", "REVENUE", "PROFIT")) == \
        spark_rows(sales.where("REVENUE <> 0"))
