"""Work on archived extracts and stored history: what changed between extracts,
whether stored history can be rebuilt, and erasing people who left."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import generations as gen
from tidewater.operators.dedupe import latest_per_key
from tidewater.operators.scd2 import SCD_ID, VALID_FROM, VALID_TO, HistorySpec, load_index
from tidewater.plans import gold
from tidewater.plans.history import load_times, run_label
from tidewater.plans.pipelines import CUSTOMER_TAGS, snapshot
from tidewater.plans.refresh import SNAPSHOTS, table_store
from tidewater.session import use_utc
from tidewater.sources import extracts as src
from tidewater.sources.bronze import to_bronze

# -- neighbouring extracts ---------------------------------------------------------


def extract_changes(spark: SparkSession, extracts: DataFrame, table: src.SourceTable) -> DataFrame:
    """Keys of each extract of a full-extract table, and how many were added,
    removed or changed since the extract before.

    All neighbours are compared in one pass: every key's rows, as digests, are
    laid out by extract, and each is held against the one before.
    """
    keys, at = list(table.keys), src.LOAD_TIME
    values = [c for c in table.columns if c not in keys and c != at]
    # JSON names each value and leaves nulls out, so different rows have different text.
    rows = latest_per_key(extracts, [*keys, at], tie_break=values).select(
        *keys, at, F.sha2(F.to_json(F.struct(*values)), 256).alias("digest"))
    loads = load_index(spark, load_times(to_bronze(extracts, table)))
    # One row per extract, so the broadcast is bounded.
    rows = rows.join(F.broadcast(loads), F.col(at) == F.col("__load"))
    w = Window.partitionBy(*keys).orderBy("__idx")
    was_there = F.coalesce(F.lag("__idx").over(w) == F.col("__idx") - 1, F.lit(False))
    stays = F.coalesce(F.lead("__idx").over(w) == F.col("__idx") + 1, F.lit(False))
    rows = rows.select(
        at, "__next", (~was_there).cast("long").alias("added"),
        (was_there & (F.lag("digest").over(w) != F.col("digest"))).cast("long").alias("changed"),
        (~stays).cast("long").alias("leaves"))
    here = F.struct(F.col(at).alias("LOADED_AT"), F.lit(1).cast("long").alias("KEYS"),
                    F.col("added").alias("ADDED"), F.lit(0).cast("long").alias("REMOVED"),
                    F.col("changed").alias("CHANGED"))
    zero = F.lit(0).cast("long")
    gone = F.struct(F.col("__next").alias("LOADED_AT"), zero.alias("KEYS"), zero.alias("ADDED"),
                    F.col("leaves").alias("REMOVED"), zero.alias("CHANGED"))
    return (rows.select(F.inline(F.array(here, gone))).where("LOADED_AT is not null")
            .groupBy("LOADED_AT").agg(*[F.sum(c).alias(c) for c in
                                        ("KEYS", "ADDED", "REMOVED", "CHANGED")])
            .select(F.lit(table.entity).alias("TABLE_NAME"), "*"))


def all_extract_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """``extract_changes`` of every full-extract table."""
    use_utc(spark)
    sources = src.read_sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        extract_changes(spark, sources[t.name], t) for t in src.SOURCES.values() if t.full_extract])


# -- history rebuilt ---------------------------------------------------------------


def compare_histories(rebuilt: DataFrame, kept: DataFrame, spec: HistorySpec,
                      name: str) -> DataFrame:
    """One row per version that either history holds, with ``MATCHES`` true
    where both hold it with every column equal (nulls equal)."""
    at = [*spec.keys, VALID_FROM]
    # Structs are compared value by value, nulls being equal to each other.
    a = rebuilt.select(*at, F.struct(*spec.columns).alias("a"))
    b = kept.select(*at, F.struct(*spec.columns).alias("b"))
    version = F.coalesce("a", "b")
    return a.join(b, at, "full_outer").select(
        F.lit(name).alias("SNAPSHOT"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in spec.keys]).alias("BUSINESS_KEY"),
        version[SCD_ID].alias(SCD_ID), F.col(VALID_FROM), version[VALID_TO].alias(VALID_TO),
        F.col("a").eqNullSafe(F.col("b")).alias("MATCHES"))


def check_history(spark: SparkSession, source_dir: str, rebuilt: Mapping[str, DataFrame],
                  work_dir: str) -> DataFrame:
    """Compare history rebuilt from all extracts with history kept by running
    each snapshot once per extract.

    The rebuilt histories are written to ``<work_dir>/rebuilt`` with all their
    columns, the kept ones to a warehouse layout in ``work_dir``.
    """
    parts = []
    for name, (_, _, spec) in SNAPSHOTS.items():
        path = f"{work_dir}/rebuilt/{name}"
        rebuilt[name].write.mode("overwrite").parquet(path)
        kept = snapshot(spark, source_dir, name, table_store(work_dir, "snapshots", name))
        parts.append(compare_histories(spark.read.parquet(path), kept, spec,
                                       name.removesuffix("_snapshot")))
    return reduce(DataFrame.unionByName, parts)


# -- erasure -----------------------------------------------------------------------

#: Columns that hold personal data of a customer's contact, in any stored table.
PERSONAL = [c for c, tags in CUSTOMER_TAGS.items() if "pii" in tags]
#: Stored tables with such columns.
CUSTOMER_STORES = [("bronze", "CUSTOMERS"), ("silver", "silver_customers"),
                   ("snapshots", "customers_snapshot"), ("gold", "dim_customer_scd2")]


def departed_customers(extracts: DataFrame) -> DataFrame:
    """Customers that some extract held but the latest doesn't."""
    last_seen = extracts.groupBy("customerNumber").agg(F.max(src.LOAD_TIME).alias("seen"))
    return last_seen.where(F.col("seen") < src.latest_load_time(extracts)).select(
        F.col("customerNumber").alias("CUSTOMER_NUMBER"))


def erase(rows: DataFrame, departed: DataFrame, key: str = "CUSTOMER_NUMBER",
          columns: Iterable[str] = PERSONAL) -> DataFrame:
    """Null the personal columns in the rows of departed customers."""
    people = departed.select(F.col("CUSTOMER_NUMBER").alias(key), F.lit(True).alias("__departed"))
    marked = rows.join(people, key, "left")
    personal = set(columns)
    return marked.select(*[
        F.when(F.col("__departed").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
        for c in rows.columns])


def erase_in_warehouse(spark: SparkSession, warehouse_dir: str, departed: DataFrame) -> list[str]:
    """Erase departed customers from every generation of every stored table.

    Rows stay, so sales reports don't change; neither do keys, flags and
    validity.  Generations without anything to erase are left alone, so
    repeating an erasure writes nothing and an interrupted one can be repeated.
    Returns what was rewritten, as ``table/generation``.
    """
    def change(rows: DataFrame) -> DataFrame | None:
        held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PERSONAL
                                           if c in rows.columns])
        if rows.join(departed, "CUSTOMER_NUMBER", "left_semi").where(held).isEmpty():
            return None
        return erase(rows, departed)

    return [f"{name}/{label}" for layer, name in CUSTOMER_STORES for label in
            gen.rewrite_generations(spark, table_store(warehouse_dir, layer, name), change)]


def erase_departed_customers(spark: SparkSession, source_dir: str, warehouse_dir: str,
                             run_ts: dt.datetime) -> DataFrame:
    """Bring the stored customer history and dimension up to date, then erase
    the customers that the source no longer has, also from a copy of the
    archived extracts (``archive/src_customers.parquet``).  The given extracts
    stay as they are.  Returns the erased history."""
    use_utc(spark)
    extracts = src.read_sources(spark, source_dir)[src.CUSTOMERS.name]
    store = table_store(warehouse_dir, "snapshots", "customers_snapshot")
    history = snapshot(spark, source_dir, "customers_snapshot", store)
    dimension = table_store(warehouse_dir, "gold", "dim_customer_scd2")
    if run_label(run_ts) not in gen.list_generations(spark, dimension):
        gen.write_generation(gold.dim_customer_scd2(history, run_ts), dimension, run_label(run_ts))
    keys = f"{warehouse_dir}/departed_customers"
    departed_customers(extracts).write.mode("overwrite").parquet(keys)
    departed = spark.read.parquet(keys)
    erase_in_warehouse(spark, warehouse_dir, departed)
    source_names = {bronze: source for source, bronze in src.BRONZE_COLUMNS.items()}
    erase(extracts, departed, "customerNumber", [source_names[c] for c in PERSONAL
                                                 if c in source_names]).write.mode(
        "overwrite").parquet(f"{warehouse_dir}/archive/src_customers.parquet")
    return gen.read_current(spark, store) if gen.list_generations(spark, store) else history
