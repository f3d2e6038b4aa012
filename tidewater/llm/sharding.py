"""Shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled with
a seed and ranked, all rows are ordered by rank divided by the size of their
source, and this order is cut into equal parts.  Each part then holds every
source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import hash_unit, rank_within, read_table


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in it, from 0).

    Needs ``doc_id`` and ``source``; all columns are kept, so pass only those
    to be written.  Row counts of any two shards differ by at most one.  Rows
    without a source form a source of their own.  The same rows and seed give
    the same shards; with fewer rows than shards, some shards stay empty.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
        F.lit(0).alias("all"), hash_unit(F.lit(seed), F.col("doc_id")).alias("shuffle"))
    ranked = rank_within(rows, ["stratum"], "shuffle", ["id"], "rank", "rows")
    spread = ranked.withColumn("fraction", (F.col("rank") + F.col("shuffle")) / F.col("rows"))
    placed = rank_within(spread.drop("rank", "rows"), ["all"], "fraction", ["stratum", "id"],
                         "place", "rows")
    shard = F.floor(F.col("place") * shards / F.col("rows"))
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*", "shard",
        (F.col("place") - F.ceil(F.col("shard") * F.col("rows") / shards)).cast("long")
        .alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards with equal row counts."""
    text = F.encode("text", "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return interleaved_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
