"""Column profiles: rows, NULLs and distinct values per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def sketch_input(df: DataFrame, name: str) -> Column:
    """A column in a form the HLL sketch counts faithfully.

    Integers go in as they are.  Everything else goes in as text with a
    one-character prefix, because the sketch skips empty strings and empty
    byte arrays, which are real distinct values here; binary values go in
    as hex.  Both forms are one-to-one, and NULL stays NULL (not counted).
    """
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return col
    text = F.hex(col) if isinstance(dtype, T.BinaryType) else col.cast("string")
    return F.concat(F.lit("v"), text)


def approx_distinct(df: DataFrame, name: str, lg_config_k: int = 14) -> Column:
    """Distinct non-NULL values estimated with a mergeable HLL sketch
    (2^lg_config_k buckets; about 0.8% relative error at 14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, name), lg_config_k))


def column_profile(df: DataFrame, table_name: str, approx: bool = False) -> DataFrame:
    """One row per column with row, NULL and distinct-value counts.

    With ``approx`` the distinct counts come from HLL sketches (one cheap
    pass with a fixed-size state per column, no shuffle of values);
    otherwise they are exact.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"__n{i}"))
        if approx:
            aggs.append(approx_distinct(df, c).alias(f"__d{i}"))
        else:
            aggs.append(F.count_distinct(col).alias(f"__d{i}"))
    stats = df.agg(*aggs)
    distinct_name = "APPROX_DISTINCT" if approx else "DISTINCT_COUNT"
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("TABLE_NAME"), F.lit(c).alias("COLUMN_NAME"),
                 F.col("__rows").cast("bigint").alias("ROW_COUNT"),
                 F.col(f"__n{i}").cast("bigint").alias("NULL_COUNT"),
                 F.col(f"__d{i}").cast("bigint").alias(distinct_name))
        for i, c in enumerate(df.columns)])
    return stats.select(F.explode(rows).alias("r")).select("r.*")
