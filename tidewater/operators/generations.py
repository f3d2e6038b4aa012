"""Generations: each run writes a complete new copy of a table.

Parquet tables cannot be merged in place, and overwriting a path that the
same plan reads deletes its input.  A run therefore writes its result to a new
generation folder ``<store>/gen=<label>``; readers take the newest complete
generation (the one with Spark's ``_SUCCESS`` marker).  Labels sort in run
order, so a rerun of an already applied run is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PREFIX = "gen="


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path, and the JVM they live in."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_generations(spark: SparkSession, store: str) -> list[str]:
    """Labels of the complete generations in ``store``, oldest first."""
    fs, root, jvm = file_system(spark, store)
    if not fs.exists(root):
        return []
    labels = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                labels.append(name[len(PREFIX):])
    return sorted(labels)


def generation_path(store: str, label: str) -> str:
    return f"{store.rstrip('/')}/{PREFIX}{label}"


def latest_generation(spark: SparkSession, store: str) -> str | None:
    labels = list_generations(spark, store)
    return labels[-1] if labels else None


def read_generation(spark: SparkSession, store: str, label: str) -> DataFrame:
    return spark.read.parquet(generation_path(store, label))


def write_generation(df: DataFrame, store: str, label: str) -> str:
    """Write ``df`` as generation ``label``; an incomplete earlier attempt at
    the same label is replaced."""
    path = generation_path(store, label)
    df.write.option("compression", "zstd").mode("overwrite").parquet(path)
    return path


def drop_generation(spark: SparkSession, store: str, label: str) -> None:
    """Delete a generation that the same run wrote and has replaced by a newer one."""
    fs, path, _ = file_system(spark, generation_path(store, label))
    fs.delete(path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path, _ = file_system(spark, path)
    return fs.exists(hadoop_path)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete generation of the table kept in ``store``."""
    label = latest_generation(spark, store)
    if label is None:
        raise FileNotFoundError(f"no complete generation in {store}")
    return read_generation(spark, store, label)


def rewrite_generations(spark: SparkSession, store: str,
                        change: Callable[[DataFrame], DataFrame | None]) -> list[str]:
    """Replace every stored generation by ``change`` of it, in place.

    ``change`` returns None for a generation that needs none, so repeating a
    rewrite writes nothing.  A generation cannot be overwritten while it is
    read: its new copy is first completed in ``<store>/rewritten-<label>`` and
    then written over it.  If a run stops in between, the next one finds that
    copy and finishes the replacement from it.  Returns the labels rewritten.
    """
    fs, root, jvm = file_system(spark, store)
    if not fs.exists(root):
        return []
    staged_prefix = "rewritten-"
    staged = {s.getPath().getName()[len(staged_prefix):] for s in fs.listStatus(root)
              if s.getPath().getName().startswith(staged_prefix)}
    complete = list_generations(spark, store)
    done = []
    for label in sorted(staged.union(complete)):
        copy = f"{store.rstrip('/')}/{staged_prefix}{label}"
        if label in complete:
            changed = change(read_generation(spark, store, label))
            if changed is None:
                continue
            changed.write.mode("overwrite").parquet(copy)
        write_generation(spark.read.parquet(copy), store, label)
        if label in complete:  # made above; one that an earlier run left stays
            fs.delete(jvm.org.apache.hadoop.fs.Path(copy), True)
        done.append(label)
    return done
