"""Extract dates and offers from saved result pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from farelake.functions.markup import (
    extract_attribute,
    extract_nth_tag_by_class,
    extract_tags_by_class,
)
from farelake.functions.prices import read_price
from farelake.operators import readings
from farelake.operators.ordering import last_per_key
from farelake.operators.skew import join_skewed
from farelake.operators.slicing import repartition_small_scan


@dataclass(frozen=True)
class PageLayout:
    """CSS classes and HTML attributes that locate prices and dates on a result page."""

    price_class: str = "price"
    date_class: str = "date"
    price_attribute: str = "aria-label"
    date_attribute: str = "data-value"


DEFAULT_LAYOUT = PageLayout()


def filter_result_pages(saved_files: DataFrame) -> DataFrame:
    """Return the saved files that are result pages."""
    return saved_files.filter(col("kind") == "page")


def prepare_pages_for_parsing(saved_files: DataFrame) -> DataFrame:
    """Return the result pages, repartitioned for parallelism if they come from a few small files."""
    return repartition_small_scan(filter_result_pages(saved_files))


def with_page_fields(
    pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add the first price label and the first two date strings found in each `body`."""

    def extract_field(css_class: str, position: int, attribute: str) -> Column:
        return extract_attribute(
            extract_nth_tag_by_class(col("body"), css_class, position), attribute
        )

    return pages.withColumns(
        {
            "price_label": extract_field(layout.price_class, 1, layout.price_attribute),
            "depart_text": extract_field(layout.date_class, 1, layout.date_attribute),
            "return_text": extract_field(layout.date_class, 2, layout.date_attribute),
        }
    )


def with_cheapest_offer(
    pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add each page's offer counts, its lowest parsable `price` and that price's first position."""
    prices = transform(
        extract_tags_by_class(col("body"), layout.price_class),
        lambda tag: read_price(extract_attribute(tag, layout.price_attribute)),
    )
    summary_cols = {
        "offers": size("_prices"),
        "readable_offers": size(array_compact("_prices")),
        "price": array_min("_prices"),
        "offer_pos": array_position("_prices", array_min("_prices")).cast("int"),
    }
    return pages.withColumn("_prices", prices).withColumns(summary_cols).drop("_prices")


def get_latest_page_per_step(pages: DataFrame) -> DataFrame:
    """Return the most recently saved page for each search and step."""
    return last_per_key(
        pages.dropna(subset=readings.STEP), readings.STEP, ["saved_at", "file_id"]
    )


def extract_page_observations(
    pages: DataFrame, searches: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the dates and fare from the latest page of each step in `searches`.

    Pages are parsed before they are grouped to avoid shuffling HTML.
    """
    parsed = (
        repartition_small_scan(pages)
        .transform(with_page_fields, layout)
        .transform(with_cheapest_offer, layout)
        .transform(readings.with_dates)
        .withColumn("fare", zeroifnull("price"))
        .select(
            *readings.STEP, "saved_at", "file_id", "dept_date", "return_date", "fare"
        )
    )
    dated = readings.impute_dates(
        get_latest_page_per_step(parsed), searches, readings.build_step_walk(pages)
    )
    return readings.drop_past_departures(dated).drop("saved_at", "file_id")


def find_rejected_pages(pages: DataFrame, resolved_searches: DataFrame) -> DataFrame:
    """Return pages that can't be loaded due to a missing step or an unknown or rejected search."""
    search_reasons = resolved_searches.select(
        "search_id", "reason", lit(True).alias("is_known")
    )
    reason = (
        when(isnull("step"), "no_step")
        .when(isnull("is_known"), "unknown_search")
        .otherwise(col("reason"))
    )
    joined = join_skewed(pages, search_reasons, ["search_id"], "file_id", "left")
    page_reasons = joined.select(
        "file_id", "file_name", "search_id", "step", reason.alias("reason")
    )
    return page_reasons.dropna(subset="reason")
