"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def completed_years(start: str | Column, as_of: dt.date | Column) -> Column:
    """Whole years from ``start`` to ``as_of`` (``EXTRACT(YEAR FROM AGE(..))``).

    The year difference, minus one when ``as_of``'s (month, day) comes before
    ``start``'s; someone hired on 29 February completes a year on 1 March.
    """
    s = F.col(start) if isinstance(start, str) else start
    a = as_of if isinstance(as_of, Column) else F.lit(as_of)
    before = (F.month(a) < F.month(s)) | ((F.month(a) == F.month(s)) & (F.dayofmonth(a) < F.dayofmonth(s)))
    return (F.year(a) - F.year(s) - F.when(before, 1).otherwise(0)).cast("int")


def on_day(ts: str | Column, day: dt.date) -> Column:
    """``ts`` within ``day`` (midnight inclusive to next midnight exclusive).

    Written as a range on the raw column so that Parquet row groups are
    skipped by their min/max statistics.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start, end = day.isoformat(), (day + dt.timedelta(days=1)).isoformat()
    return (c >= ntz(start + " 00:00:00")) & (c < ntz(end + " 00:00:00"))


def ntz(text: str | dt.datetime) -> Column:
    """A timestamp-without-zone literal, independent of the session zone."""
    if isinstance(text, dt.datetime):
        text = text.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def micros_after(ts: Column, micros: int = 1) -> Column:
    """``ts`` plus a number of microseconds."""
    return ts + F.make_dt_interval(secs=F.lit(micros / 1_000_000).cast("decimal(18,6)"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp without zone.

    Computed on the wall-clock value itself, so it does not depend on the
    session time zone (casting to a zoned timestamp would shift values around
    daylight-saving changes).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", ntz("1970-01-01 00:00:00"), c)
