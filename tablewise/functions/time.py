"""Calendar parts of dates and instants, with instants read in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Built from epoch microseconds by interval arithmetic, so neither the session time zone nor
    its daylight-saving overlaps (where a local wall time is ambiguous) can shift it."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = (micros - days * F.lit(MICROS_PER_DAY)).cast("decimal(18,0)") / F.lit(1_000_000)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0),
                                      rest.cast("decimal(18,6)"))


def utc_hour(ts) -> Column:
    """Hour 0 to 23 of an instant in UTC."""
    return F.hour(utc_wall_clock(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """An instant formatted in UTC."""
    return F.date_format(utc_wall_clock(ts), pattern)


def calendar_parts(d) -> dict[str, Column]:
    """Calendar parts of a date: day of week (1 = Sunday), of month and of year, ISO week,
    month end, year and month."""
    d = _col(d)
    return {
        "day_of_week": F.dayofweek(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "iso_week": F.weekofyear(d),
        "month_end": F.last_day(d),
        "year": F.year(d),
        "month": F.month(d),
    }
