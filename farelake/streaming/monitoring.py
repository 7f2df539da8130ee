"""Streaming jobs that monitor the collector."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count_if,
    explode,
    lit,
    to_date,
    when,
)

from farelake.functions.prices import read_price
from farelake.functions.step_sets import collect_steps, has_step, possible_steps, set_no
from farelake.operators.pages import filter_result_pages
from farelake.operators.readings import STEP, search_status, build_step_walk
from farelake.operators.slicing import filter_to_batch_searches, spread
from farelake.rules import FAILURE_LIMIT
from farelake.schemas import INT, LONG, TIMESTAMP, schema
from farelake.scratch import materialize
from farelake.sources.keyed_table import KeyedTable
from farelake.sources.tables import Tables
from farelake.streaming.jobs import StreamJob, for_each_batch

LATENESS_THRESHOLD = timedelta(hours=1)
SILENCE_TIMEOUT = timedelta(hours=2)

SEARCH_STATUS = schema(
    search_id=LONG,
    abandoned_at_step=INT,
    good_steps=LONG,
    failed_steps=LONG,
    ignored_steps=LONG,
)
HEALTH = schema(
    airline_id=LONG,
    hour_start=TIMESTAMP,
    reading_count=LONG,
    failed_clicks=LONG,
    unpriced=LONG,
    late=LONG,
)


def failure_cutoff(
    readings: DataFrame, output_dir: str, failure_limit: int = FAILURE_LIMIT
) -> StreamJob:
    """Maintain `search_status`, which records the searches to abandon and at which step.

    A late-arriving success can undo an abandonment, so a failure counter is not enough. Bitmaps of
    seen and successful steps are stored in `step_outcomes`, and each batch recomputes the status
    of its searches.
    """
    spark, step = readings.sparkSession, col("step")
    bitmaps_df = readings.groupBy("search_id", set_no(step).alias("set_no")).agg(
        collect_steps(step).alias("seen"),
        collect_steps(when(col("nav_ok"), step)).alias("succeeded"),
    )
    outcomes_table = KeyedTable(
        spark, f"{output_dir}/step_outcomes", ["search_id", "set_no"], bitmaps_df.schema
    )
    status_table = KeyedTable(
        spark, f"{output_dir}/search_status", ["search_id"], SEARCH_STATUS
    )

    def update_status(batch_df: DataFrame) -> None:
        outcomes_table.merge(batch_df)
        steps_df = (
            spread(
                materialize(filter_to_batch_searches(outcomes_table.read(), batch_df))
            )
            .withColumn("step", explode(possible_steps(col("set_no"))))
            .filter(has_step(col("seen"), step))
            .select(*STEP, has_step(col("succeeded"), step).alias("nav_ok"))
        )
        status_table.merge(
            search_status(steps_df, build_step_walk(steps_df), failure_limit)
        )

    return for_each_batch(
        bitmaps_df, status_table.path, update_status, status_table.read
    )


def collector_health(readings: DataFrame, tables: Tables, output_dir: str) -> StreamJob:
    """Maintain `collector_health`. Hourly windows never close, so late readings are still counted.

    The stream counts distinct steps per search and hour. These partial counts are stored in
    `search_hours`, and each batch re-aggregates the affected hours.
    """
    spark = readings.sparkSession
    step = col("step")
    succeeded = col("nav_ok")
    predicates = {
        "reading_count": lit(True),
        "failed_clicks": ~succeeded,
        "unpriced": succeeded & read_price(col("initial_label")).isNull(),
        "late": col("received_at") > col("captured_at") + LATENESS_THRESHOLD,
    }
    hour_start = F.window("captured_at", "1 hour")["start"].alias("hour_start")
    counts_df = readings.groupBy(
        hour_start, "search_id", set_no(step).alias("set_no")
    ).agg(
        *(
            bit_count(collect_steps(when(cond, step))).alias(name)
            for name, cond in predicates.items()
        )
    )
    hour_key = ["airline_id", "hour_start"]
    # Parquet filter pushdown works on dates but not on TIMESTAMP_NTZ, hence the `day` column.
    partials_key = ["day", "hour_start", "search_id", "set_no"]
    partials_table = KeyedTable(spark, f"{output_dir}/search_hours", partials_key)
    health_table = KeyedTable(spark, f"{output_dir}/collector_health", hour_key, HEALTH)

    def update_health(batch_df: DataFrame) -> None:
        airlines_df = filter_to_batch_searches(tables.searches, batch_df).select(
            "search_id", "airline_id"
        )
        updates_df = batch_df.join(airlines_df, "search_id", "left").withColumn(
            "day", to_date("hour_start")
        )
        partials_table.merge(updates_df)
        first_day = batch_df.agg(to_date(F.min("hour_start"))).scalar()
        recent_df = partials_table.read().filter(col("day") >= first_day)
        hourly_df = recent_df.groupBy(hour_key).agg(
            *(F.sum(name).alias(name) for name in predicates)
        )
        health_table.merge(
            hourly_df.join(
                batch_df.select("hour_start").distinct(), "hour_start", "left_semi"
            )
        )

    return for_each_batch(
        counts_df, health_table.path, update_health, health_table.read
    )


def _get_boundary_result_times(results_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each search's first and last result time per tumbling window of length `timeout`.

    A timeout period spans the end of one window and the start of the next. If it contains any
    result, it contains one of these, so the rest need not be stored for late-arriving searches.
    """
    window = F.window("result_at", f"{timeout.total_seconds():f} seconds")
    bounds = array_distinct(array(F.min("result_at"), F.max("result_at")))
    windowed_df = results_df.groupBy("search_id", window).agg(bounds.alias("ends"))
    return windowed_df.select("search_id", explode("ends").alias("result_at"))


def silent_searches(
    searches: DataFrame,
    readings: DataFrame,
    saved_files: DataFrame,
    output_dir: str,
    timeout: timedelta = SILENCE_TIMEOUT,
) -> StreamJob:
    """Maintain `silent_searches`: searches with no result within `timeout` of their run's start.

    A search is inserted on arrival and deleted once a matching result is known, regardless of
    arrival order or lateness. A stream-stream outer join would drop data behind the watermark.
    """
    deadline = (col("run_started_at") + timeout).alias("deadline")
    started_df = searches.select(
        "search_id", "run_id", "airline_id", "depart", "arrive", deadline
    )
    reading_times = readings.filter("nav_ok").select(
        "search_id", col("captured_at").alias("result_at")
    )
    page_times = filter_result_pages(saved_files).select(
        "search_id", col("saved_at").alias("result_at")
    )
    events_df = started_df.unionByName(
        reading_times.union(page_times.dropna()), allowMissingColumns=True
    )

    spark = searches.sparkSession
    results_table = KeyedTable(
        spark, f"{output_dir}/result_times", reading_times.columns, reading_times.schema
    )
    silent_table = KeyedTable(
        spark, f"{output_dir}/silent_searches", ["search_id"], started_df.schema
    )

    def update_silent_searches(batch_df: DataFrame) -> None:
        results_table.merge(_get_boundary_result_times(batch_df, timeout))
        new_searches_df = batch_df.dropna(subset="deadline").drop("result_at")
        pending_df = new_searches_df.unionByName(
            filter_to_batch_searches(silent_table.read(), batch_df)
        )
        within_timeout = col("result_at").between(
            col("deadline") - timeout, col("deadline")
        )
        status_df = materialize(
            pending_df.join(
                filter_to_batch_searches(results_table.read(), batch_df),
                "search_id",
                "left",
            )
            .groupBy(pending_df.columns)
            .agg((count_if(within_timeout) > 0).alias("answered"))
        )
        has_result = col("answered")
        silent_table.merge(
            status_df.filter(~has_result).drop("answered"),
            deletes=status_df.filter(has_result),
        )

    return for_each_batch(
        events_df, silent_table.path, update_silent_searches, silent_table.read
    )
