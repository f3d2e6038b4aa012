"""Jobs with durable effects: bronze loads, snapshot runs, incremental
merges, the publish gate, releases and the full warehouse build.

All of them write under a folder passed in by the caller (normally under the
cluster's shared checkpoint folder) and read their results back from there,
which also cuts lineage between steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import generations as gen
from tidewater.operators.checks import evaluate_checks
from tidewater.operators.release import merge_tags, restrict_by_tags
from tidewater.plans import quality, silver
from tidewater.plans.history import load_times, run_label, run_snapshots
from tidewater.plans.refresh import SNAPSHOTS, refresh_tables
from tidewater.plans.warehouse import Warehouse
from tidewater.session import use_utc
from tidewater.sources import extracts as src
from tidewater.sources.bronze import bronze_table, to_bronze, verify_load, write_full_refresh

# -- bronze load ------------------------------------------------------------------


def load_bronze(spark: SparkSession, source_dir: str, warehouse_dir: str,
                tables: list[src.SourceTable] | None = None) -> DataFrame:
    """Replace every bronze table from its source and verify the row counts.

    The rows selected from the source are counted (a count reads only the
    load-time column), and the written table is counted again when read back.
    """
    use_utc(spark)
    counts = []
    for table in sorted(tables or src.SOURCES.values(), key=lambda t: t.name):
        df = bronze_table(src.read_extracts(spark, source_dir, table), table)
        path = f"{warehouse_dir}/bronze/{table.bronze_name}"
        write_full_refresh(df, path)
        selected = df.count()
        loaded = spark.read.parquet(path).count()
        counts.append((table.bronze_name, selected, loaded))
    return verify_load(spark, counts)


# -- snapshots ---------------------------------------------------------------------

def snapshot(spark: SparkSession, source_dir: str, name: str, store: str) -> DataFrame:
    """Run a snapshot once per extract in load order (skipping runs already
    stored) and return the history after the last run."""
    use_utc(spark)
    table, clean, spec = SNAPSHOTS[name]
    bronze = to_bronze(src.read_extracts(spark, source_dir, table), table)
    return run_snapshots(spark, bronze, lambda b: clean(b, None), spec, store)


# -- incremental orders ------------------------------------------------------------


def merge_orders_extracts(spark: SparkSession, source_dir: str, store: str,
                          as_of: dt.date) -> DataFrame:
    """Merge each orders extract, in load order, into the cleaned orders
    table by order number (replace or insert; nothing is deleted).

    The table is kept as generations labelled by extract time, so the label
    of the newest generation records the last merged extract; a rerun or a
    resume skips extracts at or before it.
    """
    use_utc(spark)
    bronze = to_bronze(src.read_extracts(spark, source_dir, src.ORDERS), src.ORDERS)
    for t in load_times(bronze):
        merge_orders_extract(spark, bronze, store, t, as_of)
    return gen.read_generation(spark, store, gen.latest_generation(spark, store))


def merge_orders_extract(spark: SparkSession, bronze: DataFrame, store: str,
                         load: dt.datetime, as_of: dt.date) -> bool:
    label = run_label(load)
    latest = gen.latest_generation(spark, store)
    if latest is not None and latest >= label:
        return False
    batch = silver.silver_orders(bronze.where(F.col("_LOADED_AT") == F.lit(load)), as_of, None)
    if latest is None:
        merged = batch
    else:
        current = gen.read_generation(spark, store, latest)
        merged = current.join(batch.select("ORDER_NUMBER"), "ORDER_NUMBER", "left_anti") \
            .unionByName(batch)
    gen.write_generation(merged, store, label)
    return True


# -- publish gate ------------------------------------------------------------------

# What each published table is built from; sources are always available.
PUBLISH_INPUTS = {
    "silver_customers": [], "silver_employees": [], "silver_offices": [],
    "silver_orders": [], "silver_order_items": [], "silver_payments": [],
    "silver_products": [], "silver_product_lines": [],
    "dim_customer_scd2": ["silver_customers"],
    "dim_product_scd2": ["silver_products"],
    "dim_employee_scd2": ["silver_employees"],
    "dim_date": ["silver_orders"],
    "fact_order_items": ["silver_orders", "silver_order_items", "dim_customer_scd2",
                         "dim_product_scd2"],
    "fact_customer_payments": ["silver_payments", "dim_customer_scd2"],
}


def staging_dir(work_dir: str, run_ts: dt.datetime) -> str:
    return f"{work_dir}/staging/{run_label(run_ts)}"


def publish_gate(spark: SparkSession, tables: dict[str, DataFrame],
                 bronze_customers: DataFrame, work_dir: str, run_ts: dt.datetime,
                 already_staged: bool = False) -> DataFrame:
    """Stage every table, check the staged data, and publish a table only if
    its checks pass and everything it is built from was published.

    Tables are written to ``staging_dir(work_dir, run_ts)`` unless
    ``already_staged`` says they were read from there.  Publishing writes a
    new generation under ``<work_dir>/published/<table>``; a table that fails
    leaves its previous generation as the current one.
    """
    label = run_label(run_ts)
    staged = dict(tables) if already_staged else {}
    todo = [("bronze_customers", bronze_customers)]
    if not already_staged:
        todo = list(tables.items()) + todo
    for name, df in todo:
        path = f"{staging_dir(work_dir, run_ts)}/{name}"
        write_full_refresh(df, path)
        staged[name] = spark.read.parquet(path)
    specs = quality.silver_checks() + quality.gold_checks()
    report = evaluate_checks(staged, specs)
    failed = {r["TABLE_NAME"]: r["n"] for r in report.groupBy("TABLE_NAME").agg(
        F.count_if(F.col("STATUS") == "fail").alias("n")).collect()}
    published: dict[str, bool] = {}
    rows = []
    for name in PUBLISH_INPUTS:
        n_failed = int(failed.get(name, 0))
        ok = n_failed == 0 and all(published[i] for i in PUBLISH_INPUTS[name])
        published[name] = ok
        if ok:
            gen.write_generation(staged[name], f"{work_dir}/published/{name}", label)
        rows.append((name, n_failed, ok))
    return spark.createDataFrame(rows, "TABLE_NAME string, FAILED_CHECKS bigint, PUBLISHED boolean")


# -- releases ----------------------------------------------------------------------

# Column tags per layer; a column keeps every tag it had in any layer.
CUSTOMER_TAGS = merge_tags(
    {c: ["pii"] for c in ("CONTACT_FIRST_NAME", "CONTACT_LAST_NAME", "PHONE", "ADDRESS_LINE_1",
                          "ADDRESS_LINE_2", "CITY", "STATE", "POSTAL_CODE")},
    {"CREDIT_LIMIT": ["confidential", "financial"]},
    {"CONTACT_FULL_NAME": ["pii"]},
)
EMPLOYEE_TAGS = merge_tags(
    {c: ["pii"] for c in ("FIRST_NAME", "LAST_NAME", "EMAIL")},
    {"FULL_NAME": ["pii"]},
    {"JOB_TITLE": ["hr_data"], "MANAGER_EMPLOYEE_NUMBER": ["hr_data"]},
)


def release(spark: SparkSession, df: DataFrame, tags: dict[str, list[str]],
            deny: list[str], path: str) -> DataFrame:
    """Write the table without denied columns, tags attached, and read it back."""
    write_full_refresh(restrict_by_tags(df, tags, deny), path)
    return spark.read.parquet(path)


# -- whole build -------------------------------------------------------------------


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str,
                    run_ts: dt.datetime, as_of: dt.date) -> DataFrame:
    """Bronze, silver, snapshots, gold and the quality report in dependency
    order, from all extracts delivered so far.

    The tables are generations labelled with the run's time.  Repeating a run
    builds only what it hadn't finished; a later run builds everything anew.
    Returns what this call built and what it skipped.
    """
    use_utc(spark)
    run = refresh_tables(spark, src.read_sources(spark, source_dir), warehouse_dir,
                         run_label(run_ts), run_ts, as_of)
    tables = {**run.tables, "bronze_customers": run.tables["CUSTOMERS"]}
    run.write("checks", {"quality_report": lambda: quality.quality_report(tables, as_of)})
    return spark.createDataFrame(
        run.steps, "STEP int, LAYER string, TABLE_NAME string, STATUS string")


def warehouse_tables(w: Warehouse, names: set[str] | None = None) -> dict[str, DataFrame]:
    """The tables the checks read, keyed by table name (None: all of them)."""
    tables = {t.bronze_name: w.bronze(t) for t in src.SOURCES.values()}
    tables["bronze_customers"] = tables["CUSTOMERS"]
    return tables | {name: getattr(w, name) for name in Warehouse.BUILD_ORDER
                     if names is None or name in names}
