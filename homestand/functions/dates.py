"""Strict date and time parsers. Invalid input returns null, and results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def compact_day(number: Column) -> Column:
    """Parse a valid date from an eight-digit ``yyyyMMdd`` number."""
    digits = number.cast("string")
    iso_text = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(number.between(10_000_000, 99_999_999), iso_text.try_cast("date"))


def utc_clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` into a ``timestamp_ntz`` representing UTC."""
    is_well_formed = text.rlike(
        rf"\A{_ISO_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z"
    )
    return when(is_well_formed, text.substr(1, 19).try_cast("timestamp_ntz"))


def parse_year(text: Column) -> Column:
    """Parse a year from exactly four ASCII digits."""
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def in_year_range(date_col: Column, start_year: int, end_year: int) -> Column:
    """Check an inclusive year range using date bounds, which push down to Parquet, unlike ``year(date_col)``."""
    return date_col.between(date(start_year, 1, 1), date(end_year, 12, 31))


def yesterday(run_date: date) -> date:
    """Return the day before ``run_date``, which is the date a daily run loads."""
    return run_date - timedelta(days=1)


def tomorrow(run_date: date) -> date:
    """Return the day after ``run_date``, which is the date a daily run forecasts."""
    return run_date + timedelta(days=1)


def to_date_key(day: date) -> int:
    """Convert a date to the ``yyyyMMdd`` integer key used by the game table."""
    return day.year * 10_000 + day.month * 100 + day.day
