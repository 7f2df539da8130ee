"""Small text helpers shared by the parsers."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Matches zero or more Unicode whitespace characters; `trim` would leave tabs and no-break spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITESPACE_PATTERN}{pattern}{WHITESPACE_PATTERN}\z"


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def mask_digits(text: Column) -> Column:
    """Replace each run of digits with a single 9, so strings of the same format group together."""
    return regexp_replace(text, "[0-9]+", "9")
