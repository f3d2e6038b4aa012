"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length, then the same beginning,
then the same full hash.  Each step looks only at the rows that the step before
could not tell apart, so unique documents are never hashed in full to find
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import attach, read_table


def exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Group equal texts; the row with the largest ``doc_id`` of a group stays.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one
    row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  A
    null text counts as empty; texts that differ in case or white space differ.
    Rows that repeat a ``doc_id`` with the same text are members of one group
    and share its flags.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.left(text, F.lit(prefix_chars))).alias("prefix"),
        F.sha2(text, 256).alias("text_sha256"))

    def shared(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    same_length = shared(rows, ["n_bytes"])
    same_start = shared(attach(rows.select("n_bytes", "prefix"), same_length, ["n_bytes"]),
                        ["n_bytes", "prefix"])
    suspects = attach(rows, same_start, ["n_bytes", "prefix"])
    groups = suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).where("group_size > 1")
    return attach(rows.select("doc_id", "text_sha256"), groups, ["text_sha256"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of ``folder``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
