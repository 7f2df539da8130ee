"""DuckDB reference SQL for the expected output of the intermediate report steps."""

from farelake.plans.shared_sql import (
    FARE_KEY,
    FLAGGED_FARES,
    PLAUSIBLE_FARE_ROWS,
    SERIES_KEY,
    select_daily_fares,
    flag_blackouts,
    summarize_blackouts,
    all_not_null,
    rounded_mean,
)

_ROUTE_KEY = "dept_arpt_id, arrv_arpt_id"
_MARKET_KEY = f"{_ROUTE_KEY}, cabin_id"
_LOWEST_FARES = f"""(
    SELECT {FARE_KEY}, min(fare) AS fare FROM flight_availability
    WHERE fare > 0 AND {all_not_null(FARE_KEY)} GROUP BY ALL)"""

SCAN_TABLE = "SELECT * FROM flight_availability"

KEY_COUNTS = f"""
SELECT {FARE_KEY}, count(*) AS stored_rows FROM flight_availability
WHERE {all_not_null(FARE_KEY)} GROUP BY ALL
"""

PLAUSIBLE_FARES = (
    f"SELECT id, {SERIES_KEY}, dept_datetime, fare FROM {PLAUSIBLE_FARE_ROWS}"
)

AVERAGE_FARE = f"SELECT {SERIES_KEY}, {rounded_mean()} AS avg_fare FROM {PLAUSIBLE_FARE_ROWS} GROUP BY ALL"

ORDERED_REPORT = f"SELECT *, row_number() OVER (ORDER BY {SERIES_KEY}) AS line_no FROM ({AVERAGE_FARE})"

ROUTE_SLICE = f"""
SELECT id, {SERIES_KEY}, dept_datetime, fare FROM flight_availability
SEMI JOIN (SELECT {_ROUTE_KEY} FROM flight_availability WHERE {all_not_null(_ROUTE_KEY)}
           GROUP BY {_ROUTE_KEY} ORDER BY count(*) DESC, {_ROUTE_KEY} LIMIT 1) USING ({_ROUTE_KEY})
"""

CHRONOLOGICAL_SERIES = f"""
SELECT *, (row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY dept_datetime))::INT AS date_no
FROM {select_daily_fares()}
"""

PEAK_PRICE = f"""
SELECT {SERIES_KEY}, max(fare) FILTER (is_blackout) AS peak_price FROM {FLAGGED_FARES} GROUP BY ALL
"""

OFF_PEAK_AVERAGE = f"""
SELECT {SERIES_KEY}, avg(fare) FILTER (NOT is_blackout) AS avg_price_excluding_blackout
FROM {FLAGGED_FARES} GROUP BY ALL
"""

ROUTE_INSIGHTS = f"SELECT * FROM {summarize_blackouts(flag_blackouts(_LOWEST_FARES, _MARKET_KEY), _MARKET_KEY)}"
