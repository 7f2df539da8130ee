"""Date parsing and formatting. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
)

from farelake.functions.text import full_match_pattern

UNKNOWN_MONTH = "unknown"

_YEAR = "((?!0000)[0-9]{4})"
_DAY_OR_MONTH = "([0-9]{1,2})"
_TIME = "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_PATTERN = full_match_pattern(
    f"(?:{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}{_TIME}|{_DAY_OR_MONTH}-{_DAY_OR_MONTH}-{_YEAR})"
)


def read_date(text: Column) -> Column:
    """Parse a date in yyyy-M-d, yyyy-M-d HH:mm:ss or d-M-yyyy format; return null otherwise."""
    # The capture groups of the unmatched format are empty, so unrecognized input becomes "--".
    year_first = regexp_replace(text, rf"{_DATE_PATTERN}|(?s)\A.*+", "$1$6-$2$5-$3$4")
    return nullif(year_first, lit("--")).try_cast("date")


def month_label(day: Column) -> Column:
    """Format a date as yyyy-MM, or return `UNKNOWN_MONTH` if it is null."""
    return coalesce(substring_index(day.cast("string"), "-", 2), lit(UNKNOWN_MONTH))


def run_stamp(timestamp: Column) -> Column:
    """Format a timestamp without time zone as yyyyMMdd_HHmmss, for use in file names."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
