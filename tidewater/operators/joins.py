"""Lookups that survive hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str],
           how: str = "inner") -> DataFrame:
    """Join rows, in which a few keys may be very frequent, to a table by key.

    Adaptive execution splits an overfull partition only if both sides were
    shuffled for this join alone.  A side that a window or an aggregation has
    already dealt by the same key is not shuffled again, which would keep all
    rows of a hot customer or product in one task.  Joining on the key and its
    hash makes Spark shuffle both sides for the join; the result is the same.
    A table that is small enough is still broadcast.  Null keys match nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    check = "__key_hash"
    return (rows.withColumn(check, F.xxhash64(*keys))
            .join(per_key.withColumn(check, F.xxhash64(*keys)), [*keys, check], how)
            .drop(check))
