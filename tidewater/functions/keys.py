"""Hashed keys and calendar keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of timestamps inside hashed keys (millisecond precision, UTC).
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(cols: Sequence[Column | str], sep: str = "||") -> Column:
    """MD5 of the values as text joined by ``sep``; NULL hashes as empty text."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def time_text(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in the session zone (UTC)."""
    return F.date_format(_col(c), KEY_TIME_FORMAT)


def version_key(keys: Sequence[Column | str], valid_from: Column | str,
                sep: str = "-") -> Column:
    """MD5 of the business key and the version start, joined by ``sep``."""
    parts = [_col(k).cast("string") for k in keys] + [time_text(valid_from)]
    return F.md5(F.concat_ws(sep, *parts))


def date_key(d: Column | str) -> Column:
    """A date as the integer YYYYMMDD; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")
