"""Date and time functions.

``datediff`` counts unit *boundaries crossed*, not whole elapsed units: both
ends are truncated to the unit first, so 1999-12-31 23:59:59.999999 to
2000-01-01 00:00:00 is 1 in every unit from second to year. Weeks start on
Monday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNITS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")


def _unit(datepart: str) -> str:
    u = datepart.lower().rstrip("s") if datepart.lower() != "seconds" else "second"
    if u not in UNITS:
        raise ValueError(f"unsupported date part {datepart!r}; use one of {', '.join(UNITS)}")
    return u


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dateadd(datepart: str, interval: int | Column, value: Column | str) -> Column:
    """``value`` plus ``interval`` units. Months clamp to the end of a shorter month."""
    n = interval if isinstance(interval, Column) else F.lit(interval)
    return F.timestamp_add(_unit(datepart).upper(), n, _col(value))


def date_trunc(datepart: str, value: Column | str) -> Column:
    """Start of the enclosing period, as a timestamp without zone.

    Built from the value's own date and clock fields, so the session time zone plays no part.
    """
    unit, v = _unit(datepart), _col(value).cast("timestamp_ntz")
    if unit not in ("hour", "minute", "second"):
        return period_start(unit, v).cast("timestamp_ntz")
    minute = F.minute(v) if unit != "hour" else F.lit(0)
    second = F.second(v) if unit == "second" else F.lit(0)
    return F.make_timestamp_ntz(F.year(v), F.month(v), F.day(v), F.hour(v), minute, second)


def period_start(datepart: str, value: Column | str) -> Column:
    """Start of the enclosing period as a date."""
    unit, day = _unit(datepart), _col(value).cast("date")
    return F.trunc(day, unit) if unit in ("week", "month", "quarter", "year") else day


def last_day(value: Column | str, datepart: str = "month") -> Column:
    """Last date of the enclosing day, week (to Sunday), month, quarter or year."""
    unit = _unit(datepart)
    d = _col(value).cast("date")
    if unit in ("day", "week"):
        return F.date_add(period_start(unit, d), 6 if unit == "week" else 0)
    if unit == "month":
        return F.last_day(d)
    months = {"quarter": 3, "year": 12}.get(unit)
    if months is None:
        raise ValueError(f"last_day supports day, week, month, quarter and year, not {datepart!r}")
    return F.date_sub(F.add_months(F.trunc(d, unit), months), 1)


# Length of the fixed units in microseconds; weeks count from a Monday.
_UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
                "week": 7 * 86_400_000_000}
_MONDAY_EPOCH = "1970-01-05 00:00:00"


def wall_clock_micros(value: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a timestamp without zone, read from its fields.

    Field arithmetic never consults the session time zone, so differences of
    these values are exact elapsed wall-clock time even across daylight-saving
    changes of the session's zone.
    """
    v = _col(value).cast("timestamp_ntz")
    days = F.datediff(v.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(v) * 3600 + F.minute(v) * 60
    fraction = (F.date_part(F.lit("SECOND"), v) * 1_000_000).cast("bigint")
    return seconds * 1_000_000 + fraction


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (zone independent)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def _micros_since(value: Column, origin: str) -> Column:
    return wall_clock_micros(value) - wall_clock_micros(F.lit(origin))


def _period_index(value: Column, unit: str) -> Column:
    """The number of the unit period holding ``value``, counted without any time zone."""
    if unit in _UNIT_MICROS:
        origin = _MONDAY_EPOCH if unit == "week" else "1970-01-01 00:00:00"
        since, size = _micros_since(value, origin), F.lit(_UNIT_MICROS[unit]).cast("bigint")
        return F.call_function("div", since - F.pmod(since, size), size)
    year, month = F.year(value), F.month(value)
    if unit == "month":
        return year * 12 + month
    if unit == "quarter":
        return year * 4 + F.floor((month - 1) / 3)
    return year


def datediff(first: Column | str, second: Column | str, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``first`` to ``second``.

    Computed from wall-clock fields and microsecond offsets, so the result does
    not depend on the session time zone or its daylight-saving gaps.
    """
    unit = _unit(datepart)
    return (_period_index(_col(second), unit) - _period_index(_col(first), unit)).cast("bigint")


def intervals_between(start: Column | str, end: Column | str, datepart: str) -> Column:
    """Number of periods between two dates (boundaries crossed)."""
    return datediff(start, end, datepart)


def date_spine(spark: SparkSession, datepart: str, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """One row per period from ``start`` up to ``end``, end excluded.

    Columns: ``period_start`` (a timestamp without zone) and ``period_number``
    (1-based). Generated by ``spark.range`` on the executors.
    """
    unit = _unit(datepart)
    s, e = str(start), str(end)
    count = spark.range(1).select(
        F.timestamp_diff(unit.upper(), F.lit(s).cast("timestamp_ntz"), F.lit(e).cast("timestamp_ntz")).alias("n")
    ).first()["n"]
    count = int(count) + 1 if count is not None and count >= 0 else 0  # with a last, partial period
    base = F.lit(s).cast("timestamp_ntz")
    spine = spark.range(0, count).select(
        F.timestamp_add(unit.upper(), F.col("id").cast("int"), base).alias("period_start"),
        (F.col("id") + 1).alias("period_number"),
    )
    return spine.where(F.col("period_start") < F.lit(e).cast("timestamp_ntz"))


def current_timestamp() -> Column:
    """The query's start time as a zoned timestamp."""
    return F.current_timestamp()


def current_timestamp_ntz() -> Column:
    """The query's start time in the session time zone, without zone."""
    return F.localtimestamp()


def current_timestamp_utc() -> Column:
    """The query's start time in UTC, without zone."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")


def generate_series(spark: SparkSession, upper: int) -> DataFrame:
    """Integers 1 to ``upper`` inclusive, in column ``generated_number``."""
    return spark.range(1, upper + 1).withColumnRenamed("id", "generated_number")
