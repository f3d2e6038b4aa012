"""Aggregation building blocks that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                  value: str, out: str, buckets: Sequence[Column]) -> DataFrame:
    """Cumulative sum of ``value`` per ``partition`` in ``order``, inclusive.

    A single hot key would put all of its rows into one window task.  The
    rows are therefore split into buckets that are contiguous in ``order``
    (``buckets`` must be monotone in ``order``): each bucket gets its own
    running sum, the bucket totals get a running sum per key (one row per
    bucket), and the two are added.  No task sees more than one bucket.
    """
    names = [f"__b{i}" for i in range(len(buckets))]
    b = df.withColumns({n: c for n, c in zip(names, buckets)})
    inner_w = (Window.partitionBy(*partition, *names).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("__inner", F.sum(value).over(inner_w))
    totals = b.groupBy(*partition, *names).agg(F.sum(value).alias("__total"))
    outer_w = (Window.partitionBy(*partition).orderBy(*names)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(outer_w),
                                                       F.lit(0).cast(totals.schema["__total"].dataType)))
    joined = b.join(offsets.drop("__total"), [*partition, *names])
    return joined.withColumn(out, F.col("__inner") + F.col("__offset")).drop(
        "__inner", "__offset", *names)


def nearest_rank_percentiles(df: DataFrame, group: Sequence[str], value: str,
                             percents: dict[str, int], count_name: str = "N") -> DataFrame:
    """Exact nearest-rank percentiles: for q, the smallest value v such that
    at least q% of the group's values are <= v.

    Values are first counted per (group, value), so the work per group is
    proportional to its number of distinct values, not its rows; the rank
    test uses integer arithmetic only.  ``count_name`` holds the number of
    non-NULL values per group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy(value)
    cum = counts.withColumns({
        "__cum": F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__total": F.sum("__n").over(Window.partitionBy(*group)),
    })
    aggs = [F.min(F.when(F.col("__cum") * 100 >= F.col("__total") * q, F.col(value))).alias(name)
            for name, q in percents.items()]
    return cum.groupBy(*group).agg(F.max("__total").alias(count_name), *aggs)
