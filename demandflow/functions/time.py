"""Date and time expressions: week start, lenient parsing, frequency steps, calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for review dates, tried in this order.
# Date texts of raw exports: "2017-03-01 00:00:00", "2017-03-01", "2017-03-01T10:00:00" and "2017/03/01 10:00".
TIMESTAMP_TEXT = r"^(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d \d\d:\d\d)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: str | Column) -> Column:
    """Monday of the week holding the timestamp or date, as a date."""
    v = _col(c)
    return F.date_sub(F.to_date(v), F.weekday(v))


def parse_timestamp_text(c: str | Column) -> Column:
    """The trimmed text as ``timestamp_ntz`` if it has one of the known layouts and is a real date; else null.

    The wall-clock time is kept as written, whatever the session time zone.
    """
    v = F.trim(_col(c))
    return F.when(v.rlike(TIMESTAMP_TEXT), F.translate(v, "/", "-").try_cast("timestamp_ntz"))


def add_freq_steps(start: str | Column, freq: str | Column, steps: str | Column) -> Column:
    """``start + steps * freq`` for the codes h (hour), D (day), W (seven days), M (month) and Q (quarter).

    Calendar months keep the time of day and clamp to the month's last day.
    """
    s, f, n = _col(start), _col(freq), _col(steps).cast("int")
    return (
        F.when(f == "h", F.timestamp_add("HOUR", n, s))
        .when(f == "D", F.timestamp_add("DAY", n, s))
        .when(f == "W", F.timestamp_add("DAY", n * 7, s))
        .when(f == "M", F.timestamp_add("MONTH", n, s))
        .when(f == "Q", F.timestamp_add("MONTH", n * 3, s))
    )


def calendar_columns(c: str | Column, sub_day: bool = True) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 1), day of year, and hour and minute when ``sub_day``."""
    v = _col(c)
    cols = {
        "year": F.year(v),
        "month": F.month(v),
        "day": F.dayofmonth(v),
        "weekday": F.weekday(v) + 1,
        "day_of_year": F.dayofyear(v),
    }
    if sub_day:
        cols["hour"] = F.hour(v)
        cols["minute"] = F.minute(v)
    return cols
