"""Price label parsing and fare calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    least,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)

from farelake.functions.text import full_match_pattern
from farelake.rules import BLACKOUT_FACTOR, FARE_CEILING, FARE_FLOOR

# The currency text that the site displays next to an amount.
CURRENCY_LABEL = "US dollars"

_AMOUNT_PATTERN = full_match_pattern(r"([0-9]{1,15})(?:\.[0-9]++)?")


def read_price(label: Column) -> Column:
    """The whole dollars in a label like `199.99 US dollars`; null for any other wording."""
    dollars = regexp_extract(replace(label, lit(CURRENCY_LABEL)), _AMOUNT_PATTERN, 1)
    return nullif(dollars, lit("")).cast("bigint")


def settled_fare(initial: Column, updated: Column) -> Column:
    """Return the lower of the prices before and after a refresh, or 0 if `initial` is null."""
    return when(initial.isNotNull(), least(initial, updated)).otherwise(0)


def is_plausible(
    fare: Column, floor: int = FARE_FLOOR, ceiling: int = FARE_CEILING
) -> Column:
    """Return whether a fare is within the valid range for reports (bounds exclusive)."""
    return (fare > floor) & (fare < ceiling)


def is_blackout(
    fare: Column, mean: Column, factor: float | Column = BLACKOUT_FACTOR
) -> Column:
    """Return whether a fare exceeds the blackout threshold, `mean * factor`.

    The order of floating-point operations affects ties, so all jobs share this expression.
    """
    return fare > mean * factor


def rounded_mean_units(total: Column, count: Column, units_per_dollar: int) -> Column:
    """Compute `total / count` in units of `1 / units_per_dollar` dollars, rounded once, half up.

    Integer arithmetic avoids the double rounding of a decimal average. Only the remainder is
    scaled, so nothing overflows before the total does. `total` must be non-negative.
    """
    count = nullif(count, lit(0))
    dollars = call_function("div", total, count)
    fraction = call_function(
        "div", total % count * (2 * units_per_dollar) + count, count * 2
    )
    return dollars * units_per_dollar + fraction


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean in dollars, rounded to the nearest cent, or null if there are no fares."""
    return rounded_mean_units(total, count, 100) / 100
