"""Tag-driven release: drop columns carrying a denied tag, attach tags to
the columns that remain as column metadata."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAGS_KEY = "tags"


def merge_tags(*layers: Mapping[str, Iterable[str]]) -> dict[str, list[str]]:
    """Union of each column's tags across layers (a column keeps a tag it had
    anywhere upstream)."""
    out: dict[str, set[str]] = {}
    for layer in layers:
        for col, tags in layer.items():
            out.setdefault(col, set()).update(tags)
    return {c: sorted(t) for c, t in out.items()}


def restrict_by_tags(df: DataFrame, tags: Mapping[str, Iterable[str]],
                     deny: Iterable[str]) -> DataFrame:
    """The table without columns tagged with any of ``deny``; every kept
    column carries its tags (possibly none) in its metadata."""
    deny = set(deny)
    unknown = set(tags) - set(df.columns)
    if unknown:
        raise ValueError(f"tags name columns the table does not have: {sorted(unknown)}")
    kept = []
    for c in df.columns:
        t = sorted(set(tags.get(c, ())))
        if deny.intersection(t):
            continue
        kept.append(F.col(f"`{c}`").alias(c, metadata={TAGS_KEY: t}))
    return df.select(*kept)


def column_tags(df: DataFrame) -> dict[str, list[str]]:
    """Tags recorded in a table's column metadata."""
    return {f.name: list(f.metadata.get(TAGS_KEY, [])) for f in df.schema.fields}
