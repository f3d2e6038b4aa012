"""Helpers that the corpus operators share: stored tables, joins that survive
hot keys, ranks without a single large sort, and connected components."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, shuffles_freed


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed but lies
    at the same path, as on one machine or a shared volume."""
    root, env = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.  The
    shuffle files that writing took are deleted when it ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{purpose}-{uuid.uuid4().hex[:12]}"
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc_mod(id_col: Column, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a stable split of rows."""
    return F.crc32(id_col.cast("string")) % modulus


def attach(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a table with one row per key to rows in which a key may be hot.

    Joining on the keys and their hash makes Spark shuffle both sides for the
    join itself, even where ``per_key`` was just grouped by the same keys.
    Adaptive execution splits only such shuffles when one key holds very many
    rows.  Null keys match nothing.
    """
    check = "_key_hash"
    joined = rows.withColumn(check, F.xxhash64(*keys)).join(
        per_key.withColumn(check, F.xxhash64(*keys)), [*keys, check], how)
    return joined.drop(check)


def attach_checked(rows: DataFrame, stored_keys: DataFrame, key: str, how: str = "inner",
                   most: int = 500_000) -> DataFrame:
    """Join a stored table with one row per key to wide rows.

    Up to ``most`` keys, copies of that table go to the rows; beyond, both
    sides are shuffled.
    """
    if stored_keys.count() <= most:
        return rows.join(F.broadcast(stored_keys), key, how)
    return attach(rows, stored_keys, [key], how)


def rank_within(df: DataFrame, groups: list[str], unit: str, ties: list[str], rank: str,
                total: str) -> DataFrame:
    """Add each row's rank (from 0) in its group by ``unit``, and the group's size.

    ``unit`` lies in [0, 1) and is spread about evenly within a group.  A group
    of n rows is cut into about sqrt(n) ranges of ``unit``, ranked apart and
    shifted by the counts before them, so no task sorts a whole hot group.
    Group columns must not be null.
    """
    sizes = df.groupBy(groups).agg(F.count(F.lit(1)).alias(total))
    cut = attach(df, sizes, groups).withColumn(
        "_range", F.least(F.floor(F.col(unit) * F.ceil(F.sqrt(total))),
                          F.ceil(F.sqrt(total)) - 1).cast("long"))
    before = Window.partitionBy(groups).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    # An explicit shuffle by range: the one by group would keep a hot group whole.
    spread = cut.repartition(*groups, "_range")
    own = Window.partitionBy(*groups, "_range").orderBy(unit, *ties)
    return (attach(spread.withColumn("_own", F.row_number().over(own)), starts,
                   [*groups, "_range"])
            .withColumn(rank, F.col("_start") + F.col("_own") - 1)
            .drop("_range", "_own", "_start"))


def hash_unit(*cols: str | Column) -> Column:
    """A pseudo-random number in [0, 1) that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every id that has an edge: ``id``, ``component`` (smallest id).

    ``edges`` has columns ``a`` and ``b`` of one sortable type.  Each round
    takes the smallest label among the neighbours, then the label's own label,
    so long chains halve; rounds end when no label changes.
    """
    both = stored(edges.where("a <> b").select("a", "b").union(
        edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = attach(both.withColumnRenamed("b", "id"), labels, ["id"]).groupBy(
            F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.withColumnRenamed("component", "old").join(near, "id").select(
            "id", "old", F.least("old", "near").alias("label"))
        parents = labels.select(F.col("id").alias("label"), F.col("component").alias("parent"))
        step = stored(attach(lower, parents, ["label"]).select(
            "id", "old", F.least("label", "parent").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where("component <> old").isEmpty():
            return labels
