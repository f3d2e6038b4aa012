"""The newest row per key of a stream, and a summary that follows it.

Every micro-batch is merged into a stored table with one row per key: the one
with the greatest ordering columns so far.  A row that is delivered again
replaces the older one, so the table grows with its keys and not with their
deliveries.  The summary is computed from that table, so it can't drift.

Both are kept as generations named by the micro-batch's id.  After a restart
Spark may repeat a micro-batch under its old id; it is then skipped, or written
again from the generation before it, so every row counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import generations as gen
from tidewater.operators.dedupe import latest_per_key


def maintain_latest(stream: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    summary: Callable[[DataFrame], DataFrame], store: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start keeping the newest row per key in ``<store>/rows`` and ``summary``
    of these rows in ``<store>/summary``.

    A table that this run has written is removed when two newer ones exist.
    """
    rows, totals = f"{store}/rows", f"{store}/summary"
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        label = f"{batch_id:012d}"
        if label in gen.list_generations(spark, totals):
            return
        earlier = [x for x in gen.list_generations(spark, rows) if x < label]
        if earlier:
            batch = batch.unionByName(gen.read_generation(spark, rows, earlier[-1]))
        gen.write_generation(latest_per_key(batch, keys, tie_break=order_by), rows, label)
        gen.write_generation(summary(gen.read_generation(spark, rows, label)), totals, label)
        written.append(label)
        if len(written) > 2:
            old = written.pop(0)
            for table in (rows, totals):
                fs, path, _ = gen.file_system(spark, gen.generation_path(table, old))
                fs.delete(path, True)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summary after the last complete micro-batch."""
    return gen.read_current(spark, f"{store}/summary")
