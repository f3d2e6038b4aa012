"""Refreshing the stored warehouse, extract by extract, with a durable log.

The warehouse lies in one folder: ``<layer>/<table>/gen=<refresh>``.  A refresh
writes every table of a layer from the stored tables of the layers before it,
each as a new generation, and carries the history tables forward by the
extracts they haven't had.  A table whose generation is complete is not built
again, so a refresh that was stopped goes on where it stopped.  Its log is
written last, which is what makes a refresh finished.  The tables it replaces go
then, if the same run wrote them; history tables keep their generations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import generations as gen
from tidewater.plans import gold, quality, silver
from tidewater.plans.history import (CUSTOMER_HISTORY, EMPLOYEE_HISTORY, PRODUCT_HISTORY,
                                     run_snapshots)
from tidewater.session import shuffles_freed, use_utc
from tidewater.sources import extracts as src
from tidewater.sources.bronze import bronze_table, to_bronze

#: History tables: the source, how its rows are cleaned, and what is tracked.
SNAPSHOTS = {
    "customers_snapshot": (src.CUSTOMERS, silver.silver_customers, CUSTOMER_HISTORY),
    "products_snapshot": (src.PRODUCTS, silver.silver_products, PRODUCT_HISTORY),
    "employees_snapshot": (src.EMPLOYEES, silver.silver_employees, EMPLOYEE_HISTORY),
}
LOG_SCHEMA = "REFRESH_DATE date, TABLE_NAME string, ROW_COUNT bigint, FAILED_CHECKS bigint"
BUILD_LOG_SCHEMA = ("REFRESH string, STEP int, LAYER string, TABLE_NAME string, "
                    "STATUS string, FINISHED_AT timestamp")
# Tables of a layer don't depend on each other; so many are written at a time.
TABLES_AT_ONCE = 4


def table_store(warehouse_dir: str, layer: str, name: str) -> str:
    """Folder with the generations of a stored table."""
    return f"{warehouse_dir.rstrip('/')}/{layer}/{name}"


class Refresh:
    """One refresh of a stored warehouse: what was built, and its tables."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, label: str):
        self.spark, self.warehouse_dir, self.label = spark, warehouse_dir, label
        self.steps: list[tuple[int, str, str, str]] = []
        self.tables: dict[str, DataFrame] = {}
        self.written: list[str] = []  # stores of the tables that this run wrote

    def _log(self, layer: str, name: str, built: bool) -> None:
        self.steps.append((len(self.steps) + 1, layer, name, "built" if built else "skipped"))

    def write(self, layer: str, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Write the layer's tables that this refresh doesn't have yet."""
        def one(name: str) -> bool:
            store = table_store(self.warehouse_dir, layer, name)
            if self.label in gen.list_generations(self.spark, store):
                return False
            gen.write_generation(builders[name](), store, self.label)
            return True

        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            built = dict(zip(builders, pool.map(one, builders)))
        for name in builders:
            self._log(layer, name, built[name])
            if built[name]:
                self.written.append(table_store(self.warehouse_dir, layer, name))
            self.tables[name] = gen.read_generation(
                self.spark, table_store(self.warehouse_dir, layer, name), self.label)

    def drop_written(self) -> None:
        """Delete the tables that this run wrote, once a later refresh replaced them."""
        for store in self.written:
            gen.drop_generation(self.spark, store, self.label)

    def carry_history(self, sources: Mapping[str, DataFrame]) -> None:
        """Apply to each history table the extracts it hasn't had."""
        def one(name: str) -> tuple[DataFrame, bool]:
            table, clean, spec = SNAPSHOTS[name]
            store = table_store(self.warehouse_dir, "snapshots", name)
            before = gen.latest_generation(self.spark, store)
            history = run_snapshots(self.spark, to_bronze(sources[table.name], table),
                                    lambda b: clean(b, None), spec, store)
            return history, gen.latest_generation(self.spark, store) != before

        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            for name, (history, built) in zip(SNAPSHOTS, pool.map(one, SNAPSHOTS)):
                self._log("snapshots", name, built)
                self.tables[name] = history


def refresh_tables(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str,
                   label: str, run_ts: dt.datetime, as_of: dt.date) -> Refresh:
    """Build every table from the given extracts as generation ``label``."""
    run = Refresh(spark, warehouse_dir, label)
    t = run.tables
    run.write("bronze", {
        table.bronze_name: lambda table=table: bronze_table(sources[table.name], table)
        for table in sorted(src.SOURCES.values(), key=lambda s: s.name)})
    run.write("silver", {
        "silver_customers": lambda: silver.silver_customers(t["CUSTOMERS"], run_ts),
        "silver_employees": lambda: silver.silver_employees(t["EMPLOYEES"], run_ts),
        "silver_offices": lambda: silver.silver_offices(t["OFFICES"], run_ts),
        "silver_orders": lambda: silver.silver_orders(t["ORDERS"], as_of, run_ts),
        "silver_order_items": lambda: silver.silver_order_items(t["ORDER_DETAILS"], run_ts),
        "silver_payments": lambda: silver.silver_payments(t["PAYMENTS"], run_ts),
        "silver_products": lambda: silver.silver_products(t["PRODUCTS"], run_ts),
        "silver_product_lines": lambda: silver.silver_product_lines(t["PRODUCT_LINES"], run_ts),
    })
    run.carry_history(sources)
    run.write("gold", {
        "dim_customer_scd2": lambda: gold.dim_customer_scd2(t["customers_snapshot"], run_ts),
        "dim_product_scd2": lambda: gold.dim_product_scd2(t["products_snapshot"], run_ts),
        "dim_employee_scd2": lambda: gold.dim_employee_scd2(t["employees_snapshot"], run_ts),
        "dim_date": lambda: gold.dim_date(t["silver_orders"], as_of, run_ts),
    })
    run.write("gold", {
        "fact_order_items": lambda: gold.fact_order_items(
            t["silver_order_items"], t["silver_orders"], t["dim_customer_scd2"],
            t["dim_product_scd2"], as_of, run_ts),
        "fact_customer_payments": lambda: gold.fact_customer_payments(
            t["silver_payments"], t["dim_customer_scd2"], run_ts),
    })
    return run


def refresh_dates(sources: Mapping[str, DataFrame]) -> list[dt.date]:
    """The UTC days on which any of the sources was extracted, oldest first.

    There is one value per extract, however many rows it has.
    """
    days = reduce(DataFrame.union, [
        df.select(F.to_date(src.LOAD_TIME).alias("day")).distinct() for df in sources.values()])
    return [r["day"] for r in days.where("day is not null").distinct().orderBy("day").collect()]


def loaded_by(sources: Mapping[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The rows that had been extracted by the end of a UTC day."""
    end = F.date_add(F.lit(day), 1).cast("timestamp")
    return {name: df.where(F.col(src.LOAD_TIME) < end) for name, df in sources.items()}


def _log_rows(run: Refresh, day: dt.date) -> DataFrame:
    """Rows and failed declared checks of every table of a refresh."""
    counts = reduce(DataFrame.union, [
        df.agg(F.lit(name).alias("TABLE_NAME"), F.count(F.lit(1)).alias("ROW_COUNT"))
        for name, df in run.tables.items()])
    report = quality.declared_report(
        {**run.tables, "bronze_customers": run.tables["CUSTOMERS"]},
        quality.bronze_checks() + quality.silver_checks() + quality.gold_checks())
    failed = report.groupBy("TABLE_NAME").agg(
        F.count_if(F.col("STATUS") == "fail").alias("FAILED_CHECKS"))
    return counts.join(failed, "TABLE_NAME", "left").select(
        F.lit(day).alias("REFRESH_DATE"), "TABLE_NAME", "ROW_COUNT",
        F.coalesce("FAILED_CHECKS", F.lit(0)).cast("bigint").alias("FAILED_CHECKS"))


def monthly_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str,
                    run_ts: dt.datetime, as_of: dt.date) -> DataFrame:
    """Refresh the warehouse once for each day with new extracts.

    Returns the log: one row per refresh and table with the rows it held and
    its failed checks.  Refreshes that are already in the log are not repeated;
    ``read_build_log`` tells which tables each run built or skipped.
    """
    use_utc(spark)
    sources = src.read_sources(spark, source_dir)
    log = table_store(warehouse_dir, "log", "refreshes")
    finished = gen.list_generations(spark, log)
    days = refresh_dates(sources)
    replaced = None
    for day in days:
        label = day.isoformat()
        if label in finished:
            continue
        with shuffles_freed(spark):
            run = refresh_tables(spark, loaded_by(sources, day), warehouse_dir, label, run_ts,
                                 as_of)
            append_build_log(run)
            gen.write_generation(_log_rows(run, day).coalesce(1), log, label)
        if replaced:
            replaced.drop_written()
        replaced = run
    paths = [gen.generation_path(log, label) for label in gen.list_generations(spark, log)]
    return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths \
        else spark.createDataFrame([], LOG_SCHEMA)


def append_build_log(run: Refresh) -> None:
    """Record which tables this run of a refresh built and which it skipped."""
    rows = [(run.label, *step) for step in run.steps]
    run.spark.createDataFrame(
        rows, "REFRESH string, STEP int, LAYER string, TABLE_NAME string, STATUS string"
    ).withColumn("FINISHED_AT", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        table_store(run.warehouse_dir, "log", "builds"))


def read_build_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return spark.read.schema(BUILD_LOG_SCHEMA).parquet(table_store(warehouse_dir, "log", "builds"))
