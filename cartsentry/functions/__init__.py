"""Column expressions shared by the feature jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Timestamps are treated as wall-clock values: nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
KM_PER_MILE = 1.60934
PACIFIC_ZONE = "America/Los_Angeles"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 -> 10:01:00 is 1).

    Both values are truncated to the minute and subtracted, using calendar fields only, so a
    span across a daylight-saving change is not stretched by the session zone.
    """
    s, e = col(start), col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * 1440 + (F.hour(e) * 60 + F.minute(e)) - (F.hour(s) * 60 + F.minute(s))


def wallclock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value ``ts``, zone-free."""
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal(8,6): seconds with microseconds
    return (days * MICROS_PER_DAY
            + (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * MICROS_PER_SECOND
            + (seconds * MICROS_PER_SECOND).cast("long"))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; NULL when ``den`` is 0 or NULL (the ``x / NULLIF(y, 0)`` idiom)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def months_before(ts: str | Column, months: int) -> Column:
    """``ts`` minus whole calendar months, keeping the time of day and clamping to month end."""
    return col(ts) - F.make_ym_interval(F.lit(months // 12), F.lit(months % 12))


def days_before(ts: str | Column, days: int) -> Column:
    return col(ts) - F.make_dt_interval(F.lit(days))


def cutoff_midnight(as_of, months: int) -> Column:
    """Midnight at the start of ``as_of`` minus ``months`` calendar months, as timestamp_ntz."""
    day = F.add_months(F.lit(as_of).cast("date"), -months)
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))


def pacific_to_utc(ts: str | Column) -> Column:
    """Reads a US Pacific wall-clock value and returns the same instant as UTC wall-clock."""
    return F.convert_timezone(F.lit(PACIFIC_ZONE), F.lit("UTC"), col(ts))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the row values: a random sort key that does not depend on
    partitioning, file order or cluster size (unlike ``rand``)."""
    return F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])


def fingerprint(columns: list[str]) -> Column:
    """An aggregate over whole rows that changes when any row does, whatever their order.

    The hash of values skips NULLs, so which columns are NULL is hashed as well.
    """
    row = F.xxhash64(*[F.col(c).isNull() for c in columns], *[F.col(c) for c in columns])
    return F.concat_ws(":", F.count("*"), F.sum(row.cast("decimal(20,0)")))
