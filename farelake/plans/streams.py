"""Structured Streaming jobs.

Each job reads files as they arrive under `inbox` (one subdirectory per table), or replays the
stored tables if no inbox is given. It processes all available data and stops, unless `interval`
sets a recurring micro-batch trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.loading import target_table
from farelake.operators import lookups
from farelake.rules import BLACKOUT_FACTOR, FAILURE_LIMIT, SERIES_KEY
from farelake.sources.files import write_table
from farelake.streaming import monitoring, prices, sessions
from farelake.streaming.intake import StreamSource


def stream_ingest_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
    fare_table: str | None = None,
) -> DataFrame:
    """Ingest each search's fares as its readings arrive, using the same rules as the batch load.

    The load is idempotent across duplicate deliveries and restarts. Returns all fares inserted by
    the stream.
    """
    source = StreamSource(spark, "ingest_fares", data_dir, output_dir, inbox)
    tables, output = source.tables, source.output
    resolved_df = lookups.resolve_ids(tables.searches, tables)
    write_table(lookups.rejected(resolved_df), f"{output}/rejected_searches")
    table = target_table(spark, tables, output, fare_table)
    job = prices.ingest(source.whole_searches(), tables, table, output)
    return source.run(job, interval)


def stream_distinct_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write each search's distinct departure dates to `distinct_dates`.

    Dates repeated by a stuck or revisited page are deduplicated, regardless of date format.
    """
    source = StreamSource(spark, "distinct_dates", data_dir, output_dir, inbox)
    return source.run(prices.distinct_dates(source.readings(), source.output), interval)


def stream_average_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the mean fare per series in `current_averages` as new fares are appended."""
    source = StreamSource(spark, "average_fares", data_dir, output_dir, inbox)
    fares_df = source.stream(
        "flight_availability", "id", [*SERIES_KEY, "sample_datetime", "fare"]
    )
    return source.run(prices.average_fares(fares_df, source.output), interval)


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the most recently captured price for each departure in `latest_prices`.

    A late-arriving reading does not overwrite one with a later capture time.
    """
    source = StreamSource(spark, "latest_prices", data_dir, output_dir, inbox)
    job = prices.latest_prices(source.readings(), source.tables, source.output)
    return source.run(job, interval)


def stream_blackout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
    factor: float = BLACKOUT_FACTOR,
) -> DataFrame:
    """Append to `blackout_alerts` when a price exceeds the stored series mean times `factor`.

    Each reading triggers at most one alert. Series with no plausible stored fares trigger none.
    """
    source = StreamSource(spark, "blackout_alerts", data_dir, output_dir, inbox)
    job = prices.blackout_alerts(
        source.readings(), source.tables, source.output, factor
    )
    return source.run(job, interval)


def stream_failure_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
    failure_limit: int = FAILURE_LIMIT,
) -> DataFrame:
    """Flag the searches that the collector should abandon in `search_status`.

    A search is flagged after `failure_limit` consecutive failed clicks, unless a late-arriving
    success breaks the sequence.
    """
    source = StreamSource(spark, "failure_cutoff", data_dir, output_dir, inbox)
    job = monitoring.failure_cutoff(source.clicks(), source.output, failure_limit)
    return source.run(job, interval)


def stream_collector_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly metrics per airline in `collector_health` to detect unhealthy collectors.

    The metrics count readings, failed clicks, unparseable prices and records that arrive more than
    an hour late.
    """
    source = StreamSource(spark, "collector_health", data_dir, output_dir, inbox)
    job = monitoring.collector_health(source.readings(), source.tables, source.output)
    return source.run(job, interval)


def stream_route_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each route's readings into `route_sessions`, using a ten-minute inactivity gap.

    Many short sessions indicate stalls, and multiple searches in one session indicate duplicate
    work.
    """
    source = StreamSource(spark, "route_sessions", data_dir, output_dir, inbox)
    job = sessions.route_sessions(source.clicks(), source.tables, source.output)
    return source.run(job, interval)


def stream_silent_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track searches with no results in the first two hours of their run in `silent_searches`.

    A successful reading or saved page within that window clears the search, even if it arrives
    late. A listed search is overdue once its `deadline` has passed.
    """
    source = StreamSource(spark, "silent_searches", data_dir, output_dir, inbox)
    job = monitoring.silent_searches(
        source.stream("searches", "run_started_at"),
        source.clicks(),
        source.stream("saved_files", "saved_at", ["kind", "search_id", "saved_at"]),
        source.output,
    )
    return source.run(job, interval)
