"""Calendar and clock helpers for zone-less (wall-clock) pickup times.

Everything is computed from ``hour``/``minute``/``weekday`` of the stored
value, never by formatting through the session time zone, so results do not
move with ``spark.sql.session.timeZone`` or daylight-saving gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiplens import presets

_WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(ts: Column | str) -> Column:
    """Minute of the day 0-1439 of a timestamp, seconds dropped."""
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def clock_text(ts: Column | str) -> Column:
    """12-hour clock text such as ``07:05 PM``; NULL for a NULL time."""
    t = _col(ts)
    h = F.hour(t)
    h12 = ((h + 11) % 12) + 1
    meridiem = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(t.isNotNull(), F.format_string("%02d:%02d %s", h12, F.minute(t), meridiem))


def parse_clock_time(text: Column | str) -> Column:
    """Parse 12-hour clock text (``7:05 pm``, ``07:05 PM``) into minute of day.

    Hours 1-12 and minutes 00-59 are accepted, AM/PM in any case; ``12:mm AM``
    is just after midnight and ``12:mm PM`` just after noon.  Anything else,
    or NULL, gives NULL.
    """
    t = F.trim(_col(text))
    pattern = r"^(1[0-2]|0?[1-9]):([0-5][0-9])\s*([AaPp][Mm])$"
    ok = t.rlike(pattern)
    hour12 = F.regexp_extract(t, pattern, 1).cast("int")
    minute = F.regexp_extract(t, pattern, 2).cast("int")
    is_pm = F.upper(F.regexp_extract(t, pattern, 3)) == F.lit("PM")
    hour24 = (hour12 % 12) + F.when(is_pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(ok, hour24 * 60 + minute).cast("int")


def weekday_name(ts_or_date: Column | str) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    names = F.array(*[F.lit(n) for n in _WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(_col(ts_or_date)) + 1)


def ride_time_category(
    ts: Column | str,
    schedule: Sequence[tuple[str, Sequence[int], Sequence[tuple[int, int]]]] = presets.RUSH_HOUR_SCHEDULE,
    default: str = presets.OFF_PEAK_LABEL,
) -> Column:
    """Rush-hour label of a pickup time.

    ``schedule`` is an ordered list of (label, weekdays, minute windows); the
    first rule whose weekday and inclusive minute window match wins.  Times
    matching no rule, and NULL times, get ``default``.
    """
    t = _col(ts)
    m = minute_of_day(t)
    day = F.weekday(t)
    expr = None
    for label, days, windows in schedule:
        in_window = None
        for lo, hi in windows:
            cond = (m >= lo) & (m <= hi)
            in_window = cond if in_window is None else (in_window | cond)
        rule = day.isin(list(days)) & in_window
        expr = F.when(rule, F.lit(label)) if expr is None else expr.when(rule, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """A zone-less timestamp truncated to its clock hour (stays timestamp_ntz)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 on the clock that wrote a zone-less time."""
    t = _col(ts)
    minutes = F.unix_date(F.to_date(t)).cast("long") * 1440 + minute_of_day(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
