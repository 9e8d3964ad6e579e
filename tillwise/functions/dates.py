"""Date expressions.

Shop exports write dates as day/month/two-digit-year text (``05/02/24``).
``parse_day_first`` turns such text into a ``DATE`` strictly: anything that
is not exactly that shape, or names no real calendar day, becomes NULL.
The parse never touches the session time zone, so results are the same on
every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/two-digit year, one or two digits for day and month, nothing else.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

# Two-digit years from this value up are read as 19xx, below it as 20xx.
CENTURY_PIVOT = 70

MICROS_PER_DAY = 86_400_000_000

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def parse_day_first(text: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse ``d/M/yy`` text into a date, NULL for anything else.

    Years ``pivot``..99 mean 19xx and 00..``pivot``-1 mean 20xx.  The text
    must match the pattern exactly and name a real calendar day (29 February
    only in leap years).  The date is assembled from its integer parts with
    ``try_make_timestamp_ntz``, which returns NULL for impossible days; no
    formatter runs per row and no time zone is involved.
    """
    c = F.col(text) if isinstance(text, str) else text
    day = F.substring_index(c, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1).try_cast("int")
    yy = F.substring_index(c, "/", -1).try_cast("int")
    # pivot..99 -> 1900+, 0..pivot-1 -> 2000+, with yy written once
    year = (yy + F.lit(100 - pivot)) % 100 + F.lit(1900 + pivot)
    zero = F.lit(0)
    built = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    return F.when(c.rlike(DAY_FIRST_PATTERN), built)


def month_name(d: Column | str) -> Column:
    """Full English month name of a date (``January``), not the 3-letter form."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "MMMM")


def month_start_text(d: Column | str) -> Column:
    """First day of the date's month as ``yyyy-MM-01`` text."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(F.trunc(c, "month"), "yyyy-MM-dd")


def months_between_starts(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start``'s month to ``end``'s month.

    31 January to 1 February is 1.  Computed from year and month numbers, so
    no time zone or day-of-month rounding is involved.
    """
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_day_first_sql(text: str, pivot: int = CENTURY_PIVOT) -> str:
    """DuckDB SQL text for ``parse_day_first``."""
    yy = f"split_part({text}, '/', 3)::INT"
    iso = (
        f"printf('%04d-%02d-%02d', CASE WHEN {yy} >= {pivot} THEN 1900 ELSE 2000 END + {yy}, "
        f"split_part({text}, '/', 2)::INT, split_part({text}, '/', 1)::INT)"
    )
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN try_strptime({iso}, '%Y-%m-%d')::DATE END)"
    )
