"""Timestamp parsing and UTC calendar arithmetic.

All results are independent of the session time zone: parsing always
produces an instant, and calendar values (dates, years, months) are derived
from the UTC day number rather than from the session-local wall clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbonlens.functions.missing import null_missing

MICROS_PER_DAY = 86_400_000_000

# yyyy-mm-dd, optionally 'T' or one space and hh:mm:ss[.fraction], then
# optionally 'Z' or an offset +hh:mm / -hh:mm.
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?$"
)

# Sentinel for a project whose first issuance is unknown.
UNKNOWN_ISSUANCE = datetime(1900, 1, 1, tzinfo=timezone.utc)
# Default as-of instant used to fill an unknown retirement.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def to_micros(ts: datetime | str) -> int:
    """Microseconds since the epoch for an aware datetime or ISO string (naive means UTC)."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(ts: datetime | str) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(ts)))


def parse_iso_utc(c: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; NULL for anything outside the grammar.

    Surrounding spaces are trimmed. A missing zone means UTC and a date alone
    means midnight UTC. Impossible calendar values (2019-13-45, 2019-02-29,
    24:00:00) give NULL.  One pattern test guards the grammar; within it the
    text is completed to an explicit UTC form by its shape (a date alone has
    10 characters; an offset is the last six) and cast, so the result does
    not depend on the session time zone.
    """
    s = F.trim(c)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    complete = (F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00Z")))
                .when(has_zone, s)
                .otherwise(F.concat(s, F.lit("Z"))))
    return F.when(s.rlike(ISO_TIMESTAMP), complete.try_cast("timestamp"))


def parse_day_utc(c: Column, date_format: str) -> Column:
    """Midnight UTC of a day written in ``date_format``; NULL for other text and impossible days."""
    return F.timestamp_micros(F.unix_date(F.try_to_date(F.trim(c), date_format)).cast("long") * MICROS_PER_DAY)


def parse_iso_utc_strict(c: Column, what: str) -> Column:
    """Like parse_iso_utc, but a non-missing value outside the grammar fails the job."""
    raw = null_missing(c)
    failure = F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), raw, F.lit("'")))
    return F.when(raw.isNotNull(), F.coalesce(parse_iso_utc(raw), failure.cast("timestamp")))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant, in UTC (floored)."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def elapsed_whole_days(start: Column, end: Column) -> Column:
    """Whole days of 86,400 s from start to end, floored (toward minus infinity)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
