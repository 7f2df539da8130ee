"""Transform the collector's raw readings into one price per search and departure date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    isnotnull,
    lit,
    min_by,
    posexplode,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from farelake.functions.dates import read_date
from farelake.functions.prices import read_price, settled_fare
from farelake.functions.text import mask_digits
from farelake.operators.ordering import Walk
from farelake.rules import FAILURE_LIMIT

STEP = ["search_id", "step"]


def build_step_walk(steps: DataFrame) -> Walk:
    """Build a `Walk` over each search's steps. Pass the stored table, as it is checked eagerly."""
    return Walk.through(steps, "search_id", "step")


def with_parsed_prices(readings: DataFrame) -> DataFrame:
    """Parse both price labels and add the resulting `fare` and a `price_ok` flag."""
    initial_price = col("initial_price")
    updated_price = col("updated_price")
    price_cols = {
        "initial_price": read_price(col("initial_label")),
        "updated_price": read_price(col("updated_label")),
    }
    fare_cols = {
        "fare": settled_fare(initial_price, updated_price),
        "price_ok": initial_price.isNotNull(),
    }
    return readings.withColumns(price_cols).withColumns(fare_cols)


def with_dates(readings: DataFrame) -> DataFrame:
    """Parse the departure and return dates and set `dates_ok` if both are valid."""
    date_cols = {
        "dept_date": read_date(col("depart_text")),
        "return_date": read_date(col("return_text")),
    }
    has_both_dates = isnotnull("dept_date") & isnotnull("return_date")
    return readings.withColumns(date_cols).withColumn("dates_ok", has_both_dates)


def parse_steps(readings: DataFrame) -> DataFrame:
    """Parse dates and fares, then deduplicate. Parsing first avoids shuffling the raw text."""
    parsed = with_dates(with_parsed_prices(readings))
    return parsed.select(
        *STEP, "nav_ok", "dept_date", "return_date", "fare", "price_ok"
    ).distinct()


def flag_failure_cutoff(
    steps: DataFrame, walk: Walk, limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Flag the `limit`-th consecutive failure as `ends_search` and later steps as `after_end`."""
    failed = ~col("nav_ok")
    steps = walk.look_back(steps, counts={"_failures": failed})
    steps = walk.look_back(steps, latest={"_forgiven": when(~failed, col("_failures"))})
    at_limit = failed & (col("_failures") - zeroifnull("_forgiven") == limit - 1)
    steps = walk.look_back(steps, counts={"_limits_reached": at_limit})
    after_end = col("_limits_reached") > 0
    flagged = steps.withColumns(
        {"ends_search": at_limit & ~after_end, "after_end": after_end}
    )
    return flagged.drop("_failures", "_forgiven", "_limits_reached")


def filter_usable_steps(
    steps: DataFrame, walk: Walk, limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Return the successful steps before each search's failure cutoff."""
    flagged = flag_failure_cutoff(steps, walk, limit)
    return (
        flagged.filter(col("nav_ok") & ~col("after_end"))
        .select(steps.columns)
        .drop("nav_ok")
    )


def search_status(
    steps: DataFrame, walk: Walk, limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Return each search's cutoff step and its counts of successful, failed and ignored steps."""
    succeeded = col("nav_ok")
    within_cutoff = ~col("after_end")
    return (
        flag_failure_cutoff(steps, walk, limit)
        .groupBy("search_id")
        .agg(
            F.min(when(col("ends_search"), col("step"))).alias("abandoned_at_step"),
            count_if(within_cutoff & succeeded).alias("good_steps"),
            count_if(within_cutoff & ~succeeded).alias("failed_steps"),
            count_if(~within_cutoff).alias("ignored_steps"),
        )
    )


def impute_dates(steps: DataFrame, searches: DataFrame, walk: Walk) -> DataFrame:
    """Add the final dates and `run_day` to every step of a known search.

    If a page's dates are unparsable or unchanged, they are `imputed` as the previous step's
    departure minus one day, or as the run day for the first step. Day number plus row number is
    constant for all steps imputed from the same trusted page, so forward-filling it avoids a loop.
    """
    page_date = when(isnotnull("return_date"), col("dept_date"))
    steps = walk.look_back(
        steps, counts={"_row": lit(True)}, latest={"_shown_before": page_date}
    )
    is_trusted = page_date.isNotNull() & ~page_date.eqNullSafe(col("_shown_before"))
    anchor_day = when(is_trusted, unix_date("dept_date") + col("_row"))
    steps = walk.look_back(steps, latest={"_origin": anchor_day})

    run_days = searches.select("search_id", to_date("run_started_at").alias("run_day"))
    day_number = coalesce("_origin", unix_date("run_day")) - col("_row")
    imputed_date = date_from_unix_date(day_number.cast("int"))
    date_cols = {
        "imputed": ~is_trusted,
        "dept_datetime": when(is_trusted, col("dept_date")).otherwise(imputed_date),
        "arrv_datetime": when(is_trusted, col("return_date")).otherwise(imputed_date),
    }
    dated_steps = walk.join(steps, run_days).withColumns(date_cols)
    return dated_steps.drop(
        "dept_date", "return_date", "_row", "_shown_before", "_origin"
    )


def drop_past_departures(dated_steps: DataFrame) -> DataFrame:
    """Drop steps whose departure date is before the search's run day."""
    return dated_steps.filter(col("dept_datetime") >= col("run_day")).drop("run_day")


def deduplicate_departures(dated_steps: DataFrame) -> DataFrame:
    """Keep the earliest step for each search and departure date."""
    value_cols = [
        name for name in dated_steps.columns if name not in (*STEP, "dept_datetime")
    ]
    return dated_steps.groupBy("search_id", "dept_datetime").agg(
        F.min("step").alias("step"),
        *(min_by(name, "step").alias(name) for name in value_cols),
    )


def build_dated_steps(
    readings: DataFrame, searches: DataFrame, limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Return the usable steps of `searches` with their fares and final dates."""
    walk = build_step_walk(readings)
    return impute_dates(
        filter_usable_steps(parse_steps(readings), walk, limit), searches, walk
    )


def observations(
    readings: DataFrame, searches: DataFrame, limit: int = FAILURE_LIMIT
) -> DataFrame:
    """Return one cleaned price per search and departure, up to `limit` consecutive failures."""
    deduped = deduplicate_departures(
        drop_past_departures(build_dated_steps(readings, searches, limit))
    )
    value_cols = ["step", "arrv_datetime", "imputed", "fare", "price_ok"]
    return deduped.select("search_id", "dept_datetime", *value_cols)


def summarize_unparsed_labels(readings: DataFrame) -> DataFrame:
    """Group unparsable price labels by pattern, with counts and first and last seen dates."""
    labels = readings.select(
        *STEP,
        to_date("captured_at").alias("day"),
        posexplode(array("initial_label", "updated_label")).alias("which", "label"),
    )
    unparsed = labels.filter(isnotnull("label") & read_price(col("label")).isNull())
    patterns = unparsed.select(
        *STEP, "which", "day", mask_digits(col("label")).alias("shape")
    )
    return (
        patterns.distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("label_count"),
            count_distinct("search_id").alias("search_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
