"""Parsing raw event-time text into instants, and UTC calendar arithmetic.

Event times arrive as free text. Only one family of layouts is accepted:
``yyyy-MM-dd`` then ``T`` or a space, ``HH:mm:ss``, an optional fraction of up
to six digits and an optional offset (``Z`` or ``+hh:mm`` / ``-hh:mm``). Text
without an offset is read as UTC, whatever the session time zone is. Anything
else (other layouts, epoch digits, impossible dates, blanks) yields NULL rather
than failing the job, so one bad row can never stop a run under ANSI mode.

The calendar helpers work on epoch microseconds so that business dates and
arrival hours are UTC regardless of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layout: date, 'T' or space, time, optional 1-6 digit fraction, optional offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column) -> Column:
    """Return the instant denoted by ``text``, or NULL when it is not an accepted time.

    The layout test is a regular expression and the conversion a ``try_cast``,
    both JVM built-ins that stay inside whole-stage code generation.
    """
    # Once the layout matched, an offset is present exactly when the text ends in 'Z' or in '+hh:mm'/'-hh:mm'.
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC, with its fraction of a second if it has one."""
    seconds = F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (both DATE)."""
    return F.datediff(later, earlier)


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding DATE ``d``."""
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the calendar month holding DATE ``d``."""
    return F.trunc(d, "month")
