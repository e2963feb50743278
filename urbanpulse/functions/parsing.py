"""Column expressions that type the loosely formatted text of the feeds.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation, and none of it throws under ANSI mode: text
that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    """Text (or a number) as a double; surrounding spaces ignored, junk null."""
    return _trimmed_double(_col(c))


def _trimmed_double(c: Column) -> Column:
    text = F.trim(c.cast("string"))
    # The cast also takes number suffixes and hexadecimal, which no sensor means.
    last = F.lower(F.right(text, F.lit(1)))
    return F.when(~last.isin("d", "f") & ~F.contains(F.lower(text), F.lit("x")), text.try_cast("double"))


def coordinate(c) -> Column:
    """A coordinate given as text, e.g. ``' -23.1717630 '``, as a double."""
    return _trimmed_double(_col(c))


def whole_number(c) -> Column:
    """A count-like value as a long with any fraction truncated.

    Accepts numbers and numeric text (``1234``, ``1234.0``, `` 1234``,
    ``3.234344662E9``).  Empty text, ``NaN``, infinities and other junk
    give null.  Integer text is parsed directly so that values beyond the
    exact range of a double keep every digit.
    """
    c = _col(c)
    text = F.trim(c.cast("string"))
    return F.coalesce(text.try_cast("long"), _trimmed_double(c).try_cast("long"))


def double_to_whole(c) -> Column:
    """A double truncated to a long; null and NaN stay null."""
    return _col(c).try_cast("long")


def nan_to_null(c) -> Column:
    """Turn NaN into null, so that it neither counts nor compares above all."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def utc_timestamp(c) -> Column:
    """Date text as a UTC instant, whatever the session time zone.

    Handles ``yyyy-MM-ddTHH:mm:ss[.SSS]Z``, ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-dd`` (midnight); anything else is null.  Text without a zone
    is read as UTC by appending one before the cast.
    """
    t = F.trim(_col(c))
    # Cheap shape tests instead of regular expressions: ten characters is a
    # bare date; a trailing Z or a sign before +HH:MM / +HHMM is a zone.
    has_zone = (t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
                | (F.substring(t, -5, 1).isin("+", "-") & (F.length(t) > 10)))
    normalised = (
        F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
        .when(has_zone, t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return normalised.try_cast("timestamp")


def utc_wallclock(ts) -> Column:
    """Shift an instant so that session-zone field functions read UTC fields."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_day_of_month(ts) -> Column:
    """Day of month of an instant, in UTC."""
    return F.dayofmonth(utc_wallclock(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(ts))


def utc_date_text(ts) -> Column:
    """UTC calendar date of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd")
