"""Sessionize readings into periods of continuous collection per route.

Spark's session windows emit a session only after the watermark closes it, and drop late data.
Here, open sessions are visible and a late reading can merge two existing sessions. To allow this,
the stream pre-aggregates readings into short bursts, and each micro-batch rebuilds the stored
sessions affected by its bursts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    lag,
    to_date,
    window,
)

from farelake.functions.step_sets import collect_steps, set_no
from farelake.operators.skew import join_skewed
from farelake.operators.slicing import filter_to_batch_searches
from farelake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, schema
from farelake.scratch import materialize, materialize_with_metrics
from farelake.sources.keyed_table import KeyedTable
from farelake.sources.tables import Tables
from farelake.streaming.jobs import StreamJob, for_each_batch

SESSION_GAP = timedelta(minutes=10)

_ROUTE_KEY = ["depart", "arrive"]
_INTERVAL_FIELDS = {
    "depart": STRING,
    "arrive": STRING,
    "first_at": TIMESTAMP,
    "last_at": TIMESTAMP,
    "reading_count": LONG,
}
_BURST_KEY_FIELDS = {"day": DATE, "slot": TIMESTAMP, "search_id": LONG, "set_no": INT}
BURSTS = schema(**_INTERVAL_FIELDS, **_BURST_KEY_FIELDS)
SESSIONS = schema(**_INTERVAL_FIELDS, search_count=LONG)


def _aggregate_bursts(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate each search's distinct readings by tumbling window (slot).

    A slot is `max_gap` long, so it never spans two sessions of the same route.
    """
    step = col("step")
    slot = window("captured_at", f"{max_gap.total_seconds():f} seconds")["start"]
    return readings.groupBy(
        slot.alias("slot"), "search_id", set_no(step).alias("set_no")
    ).agg(
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        to_date(F.min("captured_at")).alias("day"),
        bit_count(collect_steps(step)).cast("bigint").alias("reading_count"),
    )


def _sessionize_bursts(bursts_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group bursts into sessions. The window function sees one row per slot, even on hot routes."""
    route_window = Window.partitionBy(_ROUTE_KEY).orderBy("slot")
    is_within_gap = col("first_at") <= lag("last_at").over(route_window) + max_gap
    slots_df = (
        bursts_df.groupBy(*_ROUTE_KEY, "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .select(
            *_ROUTE_KEY,
            "slot",
            count_if("opens").over(route_window).alias("session_no"),
        )
    )
    return (
        bursts_df.join(slots_df, [*_ROUTE_KEY, "slot"])
        .groupBy(*_ROUTE_KEY, "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reading_count").alias("reading_count"),
            count_distinct("search_id").alias("search_count"),
        )
        .drop("session_no")
    )


def _get_earliest_per_route(df: DataFrame) -> DataFrame:
    return df.groupBy(_ROUTE_KEY).agg(F.min("first_at").alias("since"))


def _read_partitions_since(table: KeyedTable, first_day: date) -> DataFrame:
    return table.read(day for day in table.parts() if day >= first_day.isoformat())


def _rebuild_sessions(
    sessions_table: KeyedTable,
    bursts_table: KeyedTable,
    new_bursts_df: DataFrame,
    max_gap: timedelta,
) -> None:
    """Recompute each route's sessions, starting from the earliest one a new burst can affect."""
    lookback_date = to_date(F.min("since") - max_gap)
    earliest_df, metrics = materialize_with_metrics(
        _get_earliest_per_route(new_bursts_df), first_day=lookback_date
    )
    if not metrics["first_day"]:
        return
    affected_df = _read_partitions_since(sessions_table, metrics["first_day"]).join(
        earliest_df, _ROUTE_KEY
    )
    affected_df = materialize(
        affected_df.filter(col("last_at") + max_gap >= col("since"))
    )
    intervals_df = affected_df.select(*_INTERVAL_FIELDS).union(
        new_bursts_df.select(*_INTERVAL_FIELDS)
    )
    cutoffs_df, metrics = materialize_with_metrics(
        _get_earliest_per_route(intervals_df), first_day=to_date(F.min("since"))
    )
    recent_bursts_df = join_skewed(
        _read_partitions_since(bursts_table, metrics["first_day"]),
        cutoffs_df,
        _ROUTE_KEY,
        "search_id",
    )
    rebuilt_df = materialize(
        _sessionize_bursts(recent_bursts_df.filter("first_at >= since"), max_gap)
    )
    sessions_table.merge(
        rebuilt_df,
        deletes=affected_df.join(rebuilt_df, sessions_table.key, "left_anti"),
    )


def route_sessions(
    readings: DataFrame, tables: Tables, output: str, max_gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Incrementally update `route_sessions` from the pre-aggregated readings in `reading_bursts`.

    Both tables are partitioned by day. A micro-batch skips partitions that predate the sessions
    it affects.
    """
    spark = readings.sparkSession
    key = [*_ROUTE_KEY, "last_at"]
    bursts_table = KeyedTable(
        spark, f"{output}/reading_bursts", list(_BURST_KEY_FIELDS), BURSTS, "day"
    )
    sessions_table = KeyedTable(
        spark, f"{output}/route_sessions", key, SESSIONS, "to_date(last_at)"
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        routes_df = (
            filter_to_batch_searches(tables.searches, batch_df)
            .select("search_id", *_ROUTE_KEY)
            .dropna()
        )
        new_bursts_df = materialize(batch_df.join(routes_df, "search_id"))
        bursts_table.merge(new_bursts_df)
        if sessions_table.exists():
            _rebuild_sessions(sessions_table, bursts_table, new_bursts_df, max_gap)
        else:
            sessions_table.merge(_sessionize_bursts(new_bursts_df, max_gap))

    return for_each_batch(
        _aggregate_bursts(readings, max_gap),
        sessions_table.path,
        upsert_batch,
        sessions_table.read,
    )
