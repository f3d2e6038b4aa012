"""Run parameters of the monthly warehouse build.

Time is always an argument of the models; these are the values a scheduled
run passes in: the run's processing time and the business date that stands
in for "today" (the last day of the reporting period).
"""

from __future__ import annotations

import datetime as dt

RUN_TS = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 6, 30)
# Open versions end at this time in the dimensions.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
