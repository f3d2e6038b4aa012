"""Bronze loading: standardized names, audit columns, full-refresh writes.

A bronze table holds source rows unchanged apart from names: every column is
renamed to upper snake case, the extract time becomes ``_LOADED_AT`` and the
source name is recorded in ``_SOURCE_TABLE``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.extracts import BRONZE_COLUMNS, SourceTable, bronze_rows


def bronze_columns(df: DataFrame) -> DataFrame:
    """Give every source column its declared bronze name, keeping order.

    A column without one, or two columns with the same one, raise.
    """
    names = [BRONZE_COLUMNS[c] for c in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"two of the columns {df.columns} have the same bronze name")
    return df.toDF(*names)


def add_audit_columns(df: DataFrame, source_table: str, loaded_at=None) -> DataFrame:
    """Add ``_SOURCE_TABLE`` and, when given, a load time for every row."""
    cols = {"_SOURCE_TABLE": F.lit(source_table)}
    if loaded_at is not None:
        cols = {"_LOADED_AT": F.lit(loaded_at).cast("timestamp"), **cols}
    return df.withColumns(cols)


def to_bronze(extracts: DataFrame, table: SourceTable) -> DataFrame:
    """Bronze shape of source rows: standardized names, the extract time as
    ``_LOADED_AT`` and the source name (without its prefix) as ``_SOURCE_TABLE``."""
    return add_audit_columns(bronze_columns(extracts), table.entity)


def bronze_table(extracts: DataFrame, table: SourceTable) -> DataFrame:
    """The rows a bronze load writes, in bronze shape."""
    return to_bronze(bronze_rows(extracts, table), table)


def write_full_refresh(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Replace the table at ``path`` with ``df``; reruns add no rows."""
    writer = df.write.option("compression", "zstd").mode("overwrite")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def verify_load(spark: SparkSession, counts: Iterable[tuple[str, int, int]]) -> DataFrame:
    """One row per loaded table comparing selected and read-back row counts."""
    rows = [(name, int(src), int(loaded)) for name, src, loaded in counts]
    df = spark.createDataFrame(
        rows, "TABLE_NAME string, SOURCE_ROWS bigint, LOADED_ROWS bigint")
    return df.withColumn(
        "STATUS", F.when(F.col("SOURCE_ROWS") == F.col("LOADED_ROWS"), F.lit("OK"))
        .otherwise(F.lit("MISMATCH")))
