"""Build searches from routes and generate the dates each search covers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_distinct,
    date_sub,
    datediff,
    exists,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    substring,
    to_date,
    when,
)

from farelake.functions.text import is_non_empty
from farelake.functions.urls import SEARCH_PAGE_URL, business_url, build_search_url
from farelake.operators.ordering import first_per_key, last_per_key
from farelake.operators.skew import join_skewed
from farelake.rules import BUSINESS, CURRENCY, SWEEP_DAYS

ROUTE_CODES = ["origin", "destination"]

_NAME_PREFIX_LENGTH = 3


def build_initial_searches(
    routes: DataFrame,
    cabin: str,
    outbound_date: date,
    return_date: date,
    base_url: str = SEARCH_PAGE_URL,
    currency: str = CURRENCY,
) -> DataFrame:
    """Add the URL, cabin and dates used to open each route's search page."""
    return routes.withColumns(
        {
            "url": build_search_url(
                col("origin"), col("destination"), base_url, currency
            ),
            "cabin": lit(cabin),
            "outbound_date": lit(outbound_date),
            "return_date": lit(return_date),
        }
    )


def build_cabin_url(url: Column, cabin: Column) -> Column:
    """Return the URL for a cabin. The site defaults to Economy, so only Business is rewritten."""
    return when(cabin == BUSINESS, business_url(url)).otherwise(url)


def get_latest_visits(route_pages: DataFrame) -> DataFrame:
    """Return the most recent page visit for each route."""
    return last_per_key(route_pages, ROUTE_CODES, ["opened_at", "page_id"])


def plan_routes(
    routes: DataFrame, route_pages: DataFrame, airline_name: str, cabin: str
) -> DataFrame:
    """Add a `status` to each zone's route, plus `url` and `cabin` if its latest visit succeeded."""
    visits = route_pages.select(
        *ROUTE_CODES,
        "opened_at",
        "page_id",
        "url",
        exists("airline_options", lambda option: option.contains(airline_name)).alias(
            "offered"
        ),
    )
    status = (
        when(isnull("page_id"), "no_page")
        .when(~col("offered").eqNullSafe(True), "no_airline")
        .when(isnull("url"), "no_url")
        .otherwise("planned")
    )
    return join_skewed(
        routes, get_latest_visits(visits), ROUTE_CODES, "zone_id", "left"
    ).select(
        *routes.columns,
        status.alias("status"),
        when(status == "planned", build_cabin_url(col("url"), lit(cabin))).alias("url"),
        when(status == "planned", cabin).alias("cabin"),
    )


def _match_airline_names(option_texts: DataFrame, airline: DataFrame) -> DataFrame:
    """Match each `option_text` to the airlines whose name it contains.

    A text can only contain a name if it contains the name's prefix. Joining the text's n-grams to
    name prefixes finds candidates without a cross join; each is then checked against the full name.
    """
    names = airline.filter(is_non_empty(col("name"))).select(
        col("id").alias("airline_id"),
        "name",
        substring("name", 1, _NAME_PREFIX_LENGTH).alias("lead"),
    )
    ngram_arrays = [
        regexp_extract_all("option_text", lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _NAME_PREFIX_LENGTH + 1)
    ]
    ngrams = option_texts.withColumn(
        "lead", explode(array_distinct(concat(*ngram_arrays)))
    )
    matches = ngrams.join(names, "lead").filter(
        col("option_text").contains(col("name"))
    )
    is_exact = col("option_text") == col("name")
    return matches.select("option_text", "airline_id", is_exact.alias("is_exact"))


def find_first_matching_options(
    route_pages: DataFrame, airline: DataFrame
) -> DataFrame:
    """Return the first filter option containing the airline's name, for each page and airline."""
    options = route_pages.select(
        "page_id", posexplode("airline_options").alias("option_pos", "option_text")
    ).withColumn("option_pos", col("option_pos") + 1)
    option_airlines = _match_airline_names(
        options.select("option_text").distinct(), airline
    )
    matches = join_skewed(options, option_airlines, ["option_text"], "page_id")
    return first_per_key(matches, ["page_id", "airline_id"], ["option_pos"])


def generate_sweep_dates(searches: DataFrame, max_days: int = SWEEP_DAYS) -> DataFrame:
    """Generate the date pairs of each search's backward sweep, going no earlier than its run day."""
    days_ahead = datediff("outbound_date", to_date("run_started_at"))
    step = explode(sequence(lit(1), least(days_ahead, lit(max_days)), lit(1)))
    return (
        searches.filter(days_ahead > 0)
        .withColumn("step", step)
        .select(
            "search_id",
            "step",
            date_sub("outbound_date", "step").alias("dept_datetime"),
            date_sub("return_date", "step").alias("arrv_datetime"),
        )
    )


def find_dates_to_recollect(
    planned_dates: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the planned dates that have no reliable price, each with a `reason`."""
    outcomes = observations.select("search_id", "dept_datetime", "imputed", "price_ok")
    reason = (
        when(isnull("imputed"), "not_read")
        .when(col("imputed"), "date_imputed")
        .when(~col("price_ok"), "no_price")
    )
    joined = planned_dates.join(outcomes, ["search_id", "dept_datetime"], "left")
    return joined.select("search_id", "dept_datetime", reason.alias("reason")).dropna()


def find_routes_to_retry(failures: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the failed routes that have not been searched since their last failure."""
    failed_routes = failures.groupBy(ROUTE_CODES).agg(
        count_distinct("file_name").alias("failed_lists"),
        F.max("saved_at").alias("last_failed_at"),
    )
    last_runs = searches.groupBy("depart", "arrive").agg(
        F.max("run_started_at").alias("last_run")
    )
    searched_since_failure = (
        (col("origin") == col("depart"))
        & (col("destination") == col("arrive"))
        & (col("last_run") > col("last_failed_at"))
    )
    return failed_routes.join(last_runs, searched_since_failure, "left_anti")
