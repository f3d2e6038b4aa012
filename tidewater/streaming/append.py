"""Append landed extracts to a bronze table, exactly once across restarts.

The file source tracks which landed files were read in the checkpoint, and
the file sink commits each micro-batch's files in its own log, so a stop at
any point neither loses nor repeats rows; readers of the sink folder see only
committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import use_utc
from tidewater.sources.bronze import to_bronze
from tidewater.sources.extracts import SourceTable


def read_landed(spark: SparkSession, landing_dir: str, table: SourceTable,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of a source table's landed extract files."""
    use_utc(spark)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_bronze_append(spark: SparkSession, landing_dir: str, table: SourceTable,
                        target: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start appending landed rows, in bronze shape, to ``target``."""
    stream = to_bronze(read_landed(spark, landing_dir, table, files_per_batch), table)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_bronze_append(spark: SparkSession, target: str) -> DataFrame:
    """Committed rows of a streamed bronze table."""
    return spark.read.parquet(target)
