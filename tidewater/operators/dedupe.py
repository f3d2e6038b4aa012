"""Keep one row per key: the newest delivery, with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | None = None,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: greatest ``order_by``, then greatest remaining columns.

    Ties on ``order_by`` (rows of one extract share a load time) go to the
    row whose remaining columns, in schema order, are greatest, NULLs last,
    so the survivor never depends on input order.  The rank filter lets
    Spark insert a partial group limit before the shuffle, so a key with
    many copies is reduced on the map side and cannot overload one task.
    """
    keys = list(keys)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != order_by]
    ordering = ([F.col(order_by).desc_nulls_last()] if order_by else []) + [
        F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
