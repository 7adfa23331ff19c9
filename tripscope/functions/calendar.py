"""Calendar parts of the pickup time.

Pickup time is wall-clock ``timestamp_ntz``, so every part is read as written,
with no time-zone shift. ``week`` is the ISO week (weeks start on Monday and
week 1 holds the year's first Thursday), so 2010-01-01 falls in week 53 and
2012-12-31 in week 1. Reports pool weeks over years, or pair ``week`` with
``week_year``, the ISO week-numbering year, never with the calendar ``year``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Calendar year and month.
Month = tuple[int, int]

_PARTS: dict[str, Callable[[Column], Column]] = {
    # The ISO week-numbering year: the year a week belongs to (2010-01-01 is
    # in week 53 of 2009); the only year to pair with ``week``.
    "week_year": lambda ts: F.extract(F.lit("YEAROFWEEK"), ts),
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "week": F.weekofyear,
    "day_of_year": F.dayofyear,
}

CALENDAR_PARTS = tuple(_PARTS)


def calendar_part(name: str, ts: str = "pickup_ts") -> Column:
    """One calendar part of ``ts`` as an ``int`` column named ``name``."""
    try:
        part = _PARTS[name]
    except KeyError:
        raise ValueError(f"unknown calendar part {name!r}; expected one of {CALENDAR_PARTS}") from None
    return part(F.col(ts)).alias(name)


def calendar_columns(parts: Iterable[str], ts: str = "pickup_ts") -> list[Column]:
    return [calendar_part(p, ts) for p in parts]


def with_calendar(df: DataFrame, parts: Iterable[str], ts: str = "pickup_ts") -> DataFrame:
    """Add the named calendar parts of ``ts`` as columns."""
    return df.withColumns({p: calendar_part(p, ts) for p in parts})


def date_of(year: Column, month: Column, day: Column) -> Column:
    """The date with the given parts (used to roll date-hour rows up to weeks)."""
    return F.make_date(year, month, day)


def in_months(year: Column | str, month: Column | str, months: Iterable[Month]) -> Column:
    """Whether a row belongs to one of ``months``; never null."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return F.coalesce((year * 100 + month).isin([100 * y + m for y, m in months]), F.lit(False))


def is_holiday(date: Column) -> Column:
    """New Year's Day, Independence Day, Thanksgiving (fourth Thursday of November) or Christmas Day."""
    day = F.month(date) * 100 + F.dayofmonth(date)
    return day.isin(101, 704, 1225) | (day.between(1122, 1128) & (F.weekday(date) == 3))
