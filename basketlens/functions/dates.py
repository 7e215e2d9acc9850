"""Date and time column expressions.

All timestamps are local wall-clock times without a zone
(TIMESTAMP_NTZ), so none of these depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down.

    From 18:00 on the 1st to 09:00 on the 3rd is 1 day, where ``datediff``
    would count 2 calendar boundaries.
    """
    return F.timestamp_diff("DAY", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def add_days(ts: Column | str, days: int | Column) -> Column:
    """``ts`` shifted by a whole number of days, time of day kept."""
    n = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", n, F.col(ts) if isinstance(ts, str) else ts)


def year_month(ts: Column | str) -> Column:
    """Calendar month as 'yyyy-MM' text."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")


def weekday_index(ts: Column | str) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def month_index(ts: Column | str) -> Column:
    """12 * year + month, so month differences are plain subtraction."""
    return F.year(ts) * 12 + F.month(ts)


def month_index_of_text(ym: Column | str) -> Column:
    """12 * year + month of a 'yyyy-MM' text."""
    col = F.col(ym) if isinstance(ym, str) else ym
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int")


def month_start(ts: Column | str) -> Column:
    """Midnight on the first day of the month of ``ts``, as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.trunc(F.to_date(ts), "month").cast("string"))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime``, with no zone conversion."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
