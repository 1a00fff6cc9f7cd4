"""Parameter handling shared by the reports.

Relative windows ("last 90 days") are anchored at an explicit ``as_of``.
When a caller gives none, the newest timestamp in the data is used, found
with one single-row aggregate.  Window bounds become literals, so they are
pushed into the Parquet scan as filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_date(v) -> dt.date | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


def to_ts(v) -> dt.datetime | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    return dt.datetime.fromisoformat(str(v))


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime.combine(d, dt.time())


def minus_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def newest(df: DataFrame, col: str):
    """Largest value of ``col`` (one-row aggregate)."""
    return df.agg(F.max(col)).first()[0]


def as_of_date(as_of, df: DataFrame, col: str) -> dt.date:
    if as_of is not None:
        return to_date(as_of)
    v = newest(df, col)
    return to_date(v) if v is not None else dt.date.today()


def as_of_ts(as_of, df: DataFrame, col: str) -> dt.datetime:
    if as_of is not None:
        return to_ts(as_of)
    v = newest(df, col)
    return to_ts(v) if v is not None else dt.datetime.now()


def ts_lit(v: dt.datetime):
    return F.lit(v).cast("timestamp_ntz")


def between_inclusive(c, start, end):
    """Optional closed range filter on a timestamp column."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(c) >= ts_lit(to_ts(start)))
    if end is not None:
        cond = cond & (F.col(c) <= ts_lit(to_ts(end)))
    return cond


def optional_eq(c, value):
    return F.lit(True) if value is None else (F.col(c) == F.lit(value))
