"""Build and rewrite search URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    url_encode,
    when,
)

SEARCH_PAGE_URL = "https://fares.example.com/search"

# The query parameter containing the search token, and the token's marker for each cabin class.
TOKEN_PARAMETER = "tfs="
ECONOMY_MARKER = "SAF"
BUSINESS_MARKER = "SAN"

_URL_PARTS_PATTERN = r"(?s)\A([^?#]*+\??)([^#]*+)(.*+)"


def form_encode(text: Column) -> Column:
    """Form-encode text, leaving exactly the RFC 3986 unreserved characters unchanged."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def build_search_url(
    origin: Column, destination: Column, base_url: str, currency: str
) -> Column:
    """Build the search URL for a route."""
    query = concat(origin, lit(" to "), destination)
    return concat(
        lit(f"{base_url}?q="),
        form_encode(query),
        lit("&curr="),
        form_encode(lit(currency)),
    )


def business_url(url: Column) -> Column:
    """Switch the URL's search token to Business class, leaving the rest of the URL unchanged."""

    def replace_cabin(parameter: Column) -> Column:
        replaced = replace(parameter, lit(ECONOMY_MARKER), lit(BUSINESS_MARKER))
        return when(parameter.startswith(TOKEN_PARAMETER), replaced).otherwise(
            parameter
        )

    base_url, query, fragment = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        base_url, array_join(transform(split(query, "&"), replace_cabin), "&"), fragment
    )
