"""Date and timestamp helpers. None of these expressions depends on the session time zone."""

import re
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    regexp_substr,
    try_to_date,
    unix_seconds,
)

RACE_TIMEZONE = "Europe/Paris"

# Epoch milliseconds of 0001-01-02 and 9999-12-30: the timestamp range that clients can represent.
EARLIEST_MILLIS = -62_135_510_400_000
LATEST_MILLIS = 253_402_128_000_000

# A run day is DDMMYYYY: exactly eight ASCII digits, in year 1000 or later.
RUN_DAY_PATTERN = "([0-9]{2})([0-9]{2})([1-9][0-9]{3})"

# A collection of dates. A None element represents rows with a null date.
Days = Collection[date | None]


def is_in_calendar(epoch_millis: str) -> str:
    """Build a SQL predicate that checks whether epoch milliseconds are in the supported range."""
    return f"({epoch_millis} BETWEEN {EARLIEST_MILLIS} AND {LATEST_MILLIS})"


def millis_to_timestamp(epoch_millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range (reported by cleaning)."""
    return expr(
        f"timestamp_millis(if({is_in_calendar(epoch_millis)}, {epoch_millis}, NULL))"
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400))


def race_date(instant: Column | str) -> Column:
    """Return the local date at the racecourse. For a late race, this is after its file date."""
    return utc_date(from_utc_timestamp(instant, RACE_TIMEZONE))


def parse_leading_date(text: Column | str, pattern: str, date_format: str) -> Column:
    """Parse the date matching `pattern` at the start of `text`; null if missing or invalid."""
    digits = regexp_substr(text, lit(f"^(?!0000){pattern}"))
    return try_to_date(digits, date_format)


def run_day(text: Column | str) -> Column:
    """Parse a DDMMYYYY string as a date; null if invalid. The input is not trimmed or repaired."""
    return parse_leading_date(text, rf"{RUN_DAY_PATTERN}\z", "ddMMyyyy")


def parse_run_day(text: str) -> date:
    """Parse a job's DDMMYYYY argument as a date, raising ValueError if it is invalid."""
    match = re.fullmatch(RUN_DAY_PATTERN, text or "")
    if not match:
        raise ValueError(f"Expected a day as DDMMYYYY, got {text!r}.")
    day, month, year = map(int, match.groups())
    return date(year, month, day)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day, {end_date}, is before the first, {start_date}."
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
