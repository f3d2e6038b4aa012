"""Data-quality checks.

A check is a query whose rows are violations: no rows means pass.  A
predicate that evaluates to NULL is not a violation.  ``CheckSpec`` describes
a declared check by kind so that a report can evaluate many checks of one
table in a single pass: every row-level check (not-null, accepted range) of a
table becomes one conditional count inside one aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- violation queries ---------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key groups held by more than one row, with their sizes; NULL keys form
    a group of their own.  Partial aggregation counts each key on the map
    side first, so a key holding most rows costs no more than any other."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values, with their counts."""
    return duplicate_keys(df.where(F.col(column).isNotNull()), [column])


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field_name: str) -> DataFrame:
    """Child rows whose non-NULL value has no match in the parent."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_accepted_range(df: DataFrame, column: str, lo=None, hi=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds."""
    return df.where(outside_range(F.col(column), lo, hi, inclusive))


def outside_range(c: Column, lo=None, hi=None, inclusive: bool = True) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        cond = cond | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    return c.isNotNull() & cond


def row_count_difference(a: DataFrame, b: DataFrame, a_name: str = "A_ROWS",
                         b_name: str = "B_ROWS", diff_name: str = "DIFFERENCE") -> DataFrame:
    """One row with both counts and ``a - b`` when they differ, else none.

    Both sides are single-row aggregates, so pairing them moves one row.
    """
    ca = a.agg(F.count(F.lit(1)).alias(a_name)).withColumn("__k", F.lit(1))
    cb = b.agg(F.count(F.lit(1)).alias(b_name)).withColumn("__k", F.lit(1))
    return (ca.join(cb, "__k").drop("__k")
            .withColumn(diff_name, F.col(a_name) - F.col(b_name))
            .where(F.col(diff_name) != 0))


# -- declared checks and reports -----------------------------------------------

@dataclass(frozen=True)
class CheckSpec:
    """A declared check on one table.

    ``kind`` is one of ``not_null``, ``unique``, ``accepted_range``,
    ``relationships``, ``equal_rowcount`` or ``custom``.  ``violations``
    (for ``custom``) returns the violating rows of the table.
    """

    table: str
    kind: str
    column: str | None = None
    lo: object = None
    hi: object = None
    parent: str | None = None
    parent_field: str | None = None
    other: str | None = None
    name: str | None = None
    severity: str = "error"
    violations: Callable[..., DataFrame] | None = field(default=None, compare=False)

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        return f"{self.kind}:{self.table}.{self.column or self.other}"


REPORT_SCHEMA = ("TABLE_NAME string, CHECK_TYPE string, COLUMN_NAME string, "
                 "CHECK_NAME string, SEVERITY string, VIOLATIONS bigint")


def _meta(spec: CheckSpec) -> list[Column]:
    return [F.lit(spec.table).alias("TABLE_NAME"), F.lit(spec.kind).alias("CHECK_TYPE"),
            F.lit(spec.column).cast("string").alias("COLUMN_NAME"),
            F.lit(spec.check_name).alias("CHECK_NAME"),
            F.lit(spec.severity).alias("SEVERITY")]


def _row_level(specs: Sequence[CheckSpec], df: DataFrame) -> DataFrame:
    """All not-null and range checks of one table in one aggregate pass."""
    counts = []
    for i, s in enumerate(specs):
        c = F.col(s.column)
        cond = c.isNull() if s.kind == "not_null" else outside_range(c, s.lo, s.hi)
        counts.append(F.count_if(cond).alias(f"__c{i}"))
    agg = df.agg(*counts)
    rows = F.array(*[F.struct(*_meta(s), F.col(f"__c{i}").cast("bigint").alias("VIOLATIONS"))
                     for i, s in enumerate(specs)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def _count_of(spec: CheckSpec, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("VIOLATIONS")).select(
        *_meta(spec), "VIOLATIONS")


def evaluate_checks(tables: dict[str, DataFrame], specs: Sequence[CheckSpec]) -> DataFrame:
    """Violation count of every check, one row per check, in spec order.

    Counts: NULL rows; distinct repeated non-NULL values; non-NULL values out
    of range; non-NULL child rows without a parent; 1 when two row counts
    differ; violating rows of a custom check.
    """
    parts: list[DataFrame] = []
    order: list[str] = []
    row_level: dict[str, list[CheckSpec]] = {}
    for s in specs:
        if s.kind in ("not_null", "accepted_range"):
            row_level.setdefault(s.table, []).append(s)
    for table, group in row_level.items():
        parts.append(_row_level(group, tables[table]))
    for s in specs:
        order.append(s.check_name)
        if s.kind in ("not_null", "accepted_range"):
            continue
        df = tables[s.table]
        if s.kind == "unique":
            parts.append(_count_of(s, check_unique(df, s.column)))
        elif s.kind == "relationships":
            parts.append(_count_of(s, check_relationships(
                df, s.column, tables[s.parent], s.parent_field)))
        elif s.kind == "equal_rowcount":
            diff = row_count_difference(df, tables[s.other])
            parts.append(_count_of(s, diff))
        elif s.kind == "custom":
            parts.append(_count_of(s, s.violations(tables)))
        else:
            raise ValueError(f"unknown check kind {s.kind!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = {name: i for i, name in enumerate(order)}
    position = F.create_map(*[x for n, i in rank.items() for x in (F.lit(n), F.lit(i))])
    return (out.withColumn("CHECK_ORDER", position[F.col("CHECK_NAME")])
            .withColumn("STATUS", F.when(F.col("VIOLATIONS") == 0, F.lit("pass"))
                        .otherwise(F.lit("fail"))))
