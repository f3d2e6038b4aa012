"""Resolve parent chains (for example reporting lines) with iterative joins.

Every node walks up one level per iteration: the active frontier is joined
with the parent table on its current node.  A walk stops at a NULL parent
(``OK``), at a parent that is not a node (``BROKEN``) or at a node already on
its path (``CYCLE``).  The number of iterations is the longest chain, and the
frontier is checkpointed every iteration so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """One row per node: ``TOP`` (last node reached; NULL for a cycle),
    ``DEPTH`` (its position, 0 for the node itself; NULL for a cycle),
    ``PATH`` (the nodes visited, up to the top or to the last node before a
    repeat) and ``CHAIN_STATUS``."""
    edges = nodes.select(F.col(node).alias("__cur"), F.col(parent).alias("__parent"))
    known = nodes.select(F.col(node).alias("__parent")).distinct().withColumn("__known", F.lit(True))
    edges = edges.join(known, "__parent", "left").select(
        "__cur", "__parent", F.coalesce("__known", F.lit(False)).alias("__known"))
    frontier = nodes.select(F.col(node).alias("__start"),
                            F.array(F.col(node)).alias("PATH"),
                            F.col(node).alias("__cur"))
    finished: list[DataFrame] = []
    while True:
        step = frontier.join(edges, "__cur")
        p = F.col("__parent")
        status = (F.when(p.isNull(), F.lit("OK"))
                  .when(~F.col("__known"), F.lit("BROKEN"))
                  .when(F.array_contains("PATH", p), F.lit("CYCLE")))
        step = step.withColumn("CHAIN_STATUS", status).checkpoint()
        done = step.where(F.col("CHAIN_STATUS").isNotNull())
        top = F.when(F.col("CHAIN_STATUS") != "CYCLE", F.col("__cur"))
        finished.append(done.select(
            F.col("__start").alias(node), top.alias("TOP"),
            F.when(F.col("CHAIN_STATUS") != "CYCLE", F.size("PATH") - 1).cast("int").alias("DEPTH"),
            "PATH", "CHAIN_STATUS"))
        frontier = (step.where(F.col("CHAIN_STATUS").isNull())
                    .select("__start", F.concat("PATH", F.array(p)).alias("PATH"),
                            p.alias("__cur")))
        if frontier.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
