"""Dates and times in UTC, whatever the time zone of the session."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    translate,
    unix_micros,
    weekofyear,
    when,
)

from shoptrail.settings import MICROS_PER_UNIT

_END_OF_YEAR_9999_MICROS = 253_402_300_799_999_999

# Calendar dates and times, with or without their separators. Groups: year, month, day, hour, minute, second, the
# fraction of the second, offset.
_ISO_8601 = (
    r"^(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Week dates and ordinal dates, though not seven digits alone. Groups: year, week, day of the week, day of the year.
_WEEK_OR_ORDINAL_DATE = r"^(?!\d{7}\z)(\d{4})-?(?:W(\d\d)-?([1-7])|(\d{3}))(?=[T ]|\z)"
_MAX_TIME_RANGES = 32


def to_micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // timedelta(microseconds=1)


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Microseconds from one timestamp to another."""
    return unix_micros(later) - unix_micros(earlier)


def period_number(time: Column | str, length: timedelta) -> Column:
    """How many whole periods of ``length`` lie between the epoch and ``time``; negative before the epoch."""
    elapsed = unix_micros(time)
    width = lit(to_micros(length))
    return call_function("div", elapsed - pmod(elapsed, width), width)


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(time, timedelta(days=1)).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(time, timedelta(hours=1)), 24).cast("int")


def period_start(time: Column | str, length: timedelta) -> Column:
    """The instant at which a timestamp's period begins, with periods of ``length`` counted from the epoch."""
    return timestamp_micros(period_number(time, length) * to_micros(length))


def utc_hour_start(time: Column | str) -> Column:
    """The instant at which a timestamp's UTC hour begins."""
    return period_start(time, timedelta(hours=1))


def within_days(time: str, last_day: date, days: int) -> Column:
    """Whether a timestamp lies in the ``days`` UTC days that end on ``last_day``, as a filter a scan can use."""
    end = datetime(last_day.year, last_day.month, last_day.day, tzinfo=UTC) + timedelta(
        days=1
    )
    return (col(time) >= end - timedelta(days=days)) & (col(time) < end)


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Whether a date lies from ``start`` to ``end``, where ``None`` is no bound."""
    return (day >= start if start else lit(True)) & (day <= end if end else lit(True))


def on_dates(time: str, dates: Collection[date]) -> Column:
    """Whether a timestamp lies on one of some UTC dates, with a few ranges around them that a scan can use."""
    if not (days := sorted(dates)):
        return lit(False)
    gaps = sorted(
        ((after - before).days, number)
        for number, (before, after) in enumerate(pairwise(days), start=1)
    )
    cuts = sorted(
        number for length, number in gaps[1 - _MAX_TIME_RANGES :] if length > 1
    )
    firsts = (
        datetime.combine(days[number], datetime.min.time(), UTC)
        for number in [0, *cuts]
    )
    lasts = (
        datetime.combine(days[number - 1], datetime.max.time(), UTC)
        for number in [*cuts, len(days)]
    )
    ranges = map(col(time).between, firsts, lasts)
    return reduce(or_, ranges) & utc_date(time).isin(days)


def week_start_date(day: Column) -> Column:
    """The Monday on or before a date."""
    return date_sub(day, F.weekday(day))


def from_epoch(count: Column, unit: str) -> Column:
    """The instant ``count`` units after the epoch; null past the year 9999."""
    factor = MICROS_PER_UNIT[unit]
    return when(
        count <= _END_OF_YEAR_9999_MICROS // factor, timestamp_micros(count * factor)
    )


def from_iso_8601(text: Column) -> Column:
    """Read ISO 8601 text with its offset, or as UTC if it has none. Anything else gives null.

    A plain cast would use the session's zone, and would take junk such as ``'2024'`` or ``'10:30'``.
    """
    text = when(
        text.rlike(_WEEK_OR_ORDINAL_DATE), _normalize_to_calendar_date(text)
    ).otherwise(text)
    spelled_out = regexp_replace(text, _ISO_8601, "$1-$2-$3T$4:$5:$6.$7 $8")
    filled = regexp_replace(
        regexp_replace(spelled_out, r"(?<=[T:.])(?!\d)", "00"), r" \z", "Z"
    )
    return when(text.rlike(_ISO_8601), replace(filled, lit(" ")).try_cast("timestamp"))


def folder_date(path: Column | str) -> Column:
    """The date in a leading ``YYYY/MM/DD/`` of a path; null if there is none or no such day exists."""
    prefix = regexp_extract(path, r"^(?!0000)(\d{4}/\d\d/\d\d)/", 1)
    return translate(prefix, "/", "-").try_cast("date")


def _normalize_to_calendar_date(text: Column) -> Column:
    """A text with its leading week date or ordinal date written as a calendar date; null if there is no such day."""
    year, week, weekday, ordinal = (
        regexp_extract(text, _WEEK_OR_ORDINAL_DATE, n).try_cast("int")
        for n in (1, 2, 3, 4)
    )
    new_year = make_date(year, lit(1), lit(1))
    # The first week is the one with the fourth of January.
    by_week = date_add(
        week_start_date(date_add(new_year, 3)), 7 * (week - 1) + weekday - 1
    )
    by_ordinal = date_add(new_year, ordinal - 1)
    day = when(weekofyear(by_week) == week, by_week).when(
        F.year(by_ordinal) == year, by_ordinal
    )
    return concat(day.cast("string"), regexp_replace(text, _WEEK_OR_ORDINAL_DATE, ""))
