"""Date-time parsing and calendar fields.

A departure is *dated* when its text is ``YYYY-MM-DD HH:MM:SS`` with an optional ``.``
and one to six fraction digits, and names a real date-time. Anything else (null, empty,
``NA``, day-first text, 2019-02-30, all-zero dates) parses to null, so it falls into no
month and no day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted departure text: date, one space, time, optional 1-6 digit fraction.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Lower-case English month names, January first; used for file keys such as may.csv.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str | None = None) -> Column:
    """Text to ``timestamp_ntz``; null unless the text is a real date-time.

    Without ``fmt`` the text must match :data:`DATETIME_TEXT`; the cast then rejects
    impossible calendar values. With ``fmt`` a Spark datetime pattern is used instead.
    """
    c = _col(c)
    if fmt is not None:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(c.rlike(DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def month_of_year(ts) -> Column:
    """Month number 1..12."""
    return F.month(_col(ts))


def day_of_month(ts) -> Column:
    """Day number 1..31."""
    return F.dayofmonth(_col(ts))


def month_name_of_number(m) -> Column:
    """Lower-case English month name of a month number 1..12 (null otherwise)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.get(names, _col(m) - 1)


def month_name(ts) -> Column:
    """Lower-case English month name of a timestamp, independent of locale settings."""
    return month_name_of_number(F.month(_col(ts)))


def month_key(name, kind: str = "data") -> Column:
    """File key of a month: ``<month>.csv`` for data, ``<month>_count.csv`` for counts."""
    suffix = ".csv" if kind == "data" else "_count.csv"
    return F.concat(_col(name), F.lit(suffix))


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock value.

    Computed from the calendar fields, so no session time zone (and no daylight-saving
    shift) enters the arithmetic.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60
    frac = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + secs * 1_000_000 + frac


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (both wall-clock ``timestamp_ntz``)."""
    return wall_micros(end) - wall_micros(start)


def epoch_instant(ts) -> Column:
    """A ``timestamp`` for a ``timestamp_ntz`` wall-clock value, read as UTC.

    Watermarks need ``timestamp``; a plain cast would depend on the session time zone and
    fold daylight-saving gaps, so the wall clock is mapped through epoch microseconds.
    """
    return F.timestamp_micros(wall_micros(ts))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, the fraction truncated toward zero."""
    micros = micros_between(start, end)
    return (F.when(micros >= 0, F.floor(micros / 1_000_000))
            .otherwise(-F.floor(-micros / 1_000_000))).cast("bigint")
