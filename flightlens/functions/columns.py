"""Column expressions shared by the warehouse and feature tables.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.settings import DEFAULTS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate key parts with no separator; null when any part is null.

    Numbers are rendered as plain decimal text.
    """
    return F.concat(*[_col(p).cast("string") for p in parts])


def parse_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text as a date; null when the text is not a valid date."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def as_of_date(as_of: str = DEFAULTS.as_of) -> Column:
    return F.lit(as_of).cast("date")


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when ``later`` is earlier."""
    return F.datediff(_col(later), _col(earlier))


def within_months(date: ColumnOrName, months: int, as_of: str = DEFAULTS.as_of) -> Column:
    """``date`` plus ``months`` months (month ends clamp) lies after the as-of date."""
    return F.add_months(_col(date), months) > as_of_date(as_of)


def within_days(date: ColumnOrName, days: int, as_of: str = DEFAULTS.as_of) -> Column:
    """``date`` plus ``days`` days lies after the as-of date."""
    return F.date_add(_col(date), days) > as_of_date(as_of)


def after_months_before_as_of(date: ColumnOrName, months: int,
                              as_of: str = DEFAULTS.as_of) -> Column:
    """``date`` lies after the as-of date moved back ``months`` months."""
    return _col(date) > F.add_months(as_of_date(as_of), -months)


def great_circle_miles(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                       lon2: ColumnOrName, radius: float = DEFAULTS.earth_radius_miles,
                       pi: float = DEFAULTS.pi) -> Column:
    """Haversine distance in miles between two points given in degrees.

    Degrees convert to radians with the fixed ``pi`` of the airline's formula,
    not the exact constant; a null coordinate gives a null distance.
    """
    rad = pi / 180.0
    la1 = _col(lat1).cast("double") * rad
    la2 = _col(lat2).cast("double") * rad
    dlat = la1 - la2
    dlon = (_col(lon1).cast("double") - _col(lon2).cast("double")) * rad
    inner = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(inner))


def haul_type(distance: ColumnOrName, long_haul: float = DEFAULTS.long_haul_miles) -> Column:
    """``L`` above the long-haul distance, otherwise ``S`` (also for null)."""
    return F.when(_col(distance) > long_haul, F.lit("L")).otherwise(F.lit("S"))


def departure_hour(time_text: ColumnOrName) -> Column:
    """Characters 12 and 13 of a ``yyyy-MM-dd HH:mm:ss`` time."""
    return F.substring(_col(time_text), 12, 2)


def is_late(delay_minutes: ColumnOrName) -> Column:
    """A leg is late only with a positive delay; a null delay is on time."""
    return F.coalesce(_col(delay_minutes) > 0, F.lit(False))


def in_range(c: ColumnOrName, low: int, high: int) -> Column:
    return _col(c).between(low, high)


def route_distance(df: DataFrame, origin: tuple[str, str] = ("latitude", "longitude"),
                   dest: tuple[str, str] = ("latitude_dest", "longitude_dest"),
                   long_haul: float = DEFAULTS.long_haul_miles, distance: str = "orig_dest_dist",
                   haul: str = "haul_type") -> DataFrame:
    """Add the great-circle distance between two coordinate pairs and its haul class."""
    miles = great_circle_miles(origin[0], origin[1], dest[0], dest[1])
    return df.withColumn(distance, miles).withColumn(haul, haul_type(distance, long_haul))


def lookback_flags(df: DataFrame, date: ColumnOrName, periods: dict[str, tuple[str, int]],
                   as_of: str = DEFAULTS.as_of) -> DataFrame:
    """Add one boolean column per look-back period.

    ``periods`` maps a column name to ``("days", n)`` or ``("months", n)``
    (the row's date moved forward lies after the as-of date) or
    ``("months_before", n)`` (the date lies after the as-of date moved back).
    Look-backs have no upper bound, so later dates are flagged too.
    """
    flags = {}
    for name, (unit, n) in periods.items():
        if unit == "days":
            flags[name] = within_days(date, n, as_of)
        elif unit == "months":
            flags[name] = within_months(date, n, as_of)
        elif unit == "months_before":
            flags[name] = after_months_before_as_of(date, n, as_of)
        else:
            raise ValueError(f"unknown period unit {unit!r}")
    return df.withColumns(flags)


def clock_time(time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a time on the clock, free of time zones; null if invalid."""
    return F.when(time.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), time.try_cast("timestamp_ntz"))


def clock_seconds(time: Column) -> Column:
    """Seconds on the clock since 1970 of ``yyyy-MM-dd HH:mm:ss`` text; null if invalid."""
    t = clock_time(time)
    return F.unix_date(t.cast("date")).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def past_months(as_of: str, months: int) -> list[tuple[str, str]]:
    """First and last day of each of the last ``months`` calendar months up to a month's end, and of all of them."""
    end = date.fromisoformat(as_of)
    starts = [date((n := 12 * end.year + end.month - 1 - back) // 12, n % 12 + 1, 1) for back in range(months - 1, -1, -1)]
    ends = [start - timedelta(days=1) for start in starts[1:]] + [end]
    return [(a.isoformat(), b.isoformat()) for a, b in [*zip(starts, ends), (starts[0], end)]]
