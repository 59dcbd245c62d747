"""Date expressions: UTC days, day-first text dates, month keys, seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any text matches whole; its groups are empty unless it starts with a day-first date.
_DAY_FIRST = r"(?s)^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s.*)?\z|^.*\z"


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def day_first_date(text: Column) -> Column:
    """First white-space token read as d/M/yyyy; the time is dropped.

    '05/03/2022 10:00' and '5/3/2022' give 2022-03-05. Impossible dates,
    other layouts, empty text and null give null.
    """
    return F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1").try_cast("date")


def year_month(day: Column) -> Column:
    """Integer yyyyMM key of a date."""
    return F.year(day) * 100 + F.month(day)


def yyyymmdd(day: Column) -> Column:
    """Compact day text used in file names."""
    return F.date_format(day, "yyyyMMdd")


def season_flags(day: Column) -> dict[str, Column]:
    """Southern-hemisphere seasons by month and day, any year, inclusive.

    autumn 20 Mar–20 Jun, winter 21 Jun–22 Sep, spring 23 Sep–20 Dec,
    summer 21 Dec–19 Mar. Exactly one flag is 1 for a non-null day.
    """
    md = F.month(day) * 100 + F.dayofmonth(day)
    autumn = md.between(320, 620)
    winter = md.between(621, 922)
    spring = md.between(923, 1220)
    summer = (md >= 1221) | (md <= 319)
    return {name: cond.cast("int")
            for name, cond in (("autumn", autumn), ("winter", winter),
                               ("spring", spring), ("summer", summer))}
