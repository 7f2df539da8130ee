"""DuckDB reference SQL for the expected first-run output of the incremental refresh jobs."""

from farelake.plans.shared_sql import (
    FLAGGED_FARES,
    FRESH_FARES,
    PLAUSIBLE_FARE_ROWS,
    SERIES_KEY,
    select_daily_fares,
    flag_blackouts,
    all_not_null,
    rounded_mean,
    periods,
)

_DEPARTURE_KEY = f"{SERIES_KEY}, dept_datetime"
_IS_OLD = "(sample_datetime IS NULL OR sample_datetime < DATE '2024-01-01')"
_OLD_FLAGS = flag_blackouts(
    select_daily_fares(f"(FROM flight_availability WHERE {_IS_OLD})")
)

UPSERT_CURRENT_FARES = f"""
WITH target AS (
    SELECT {_DEPARTURE_KEY}, fare, sample_datetime FROM flight_availability
    WHERE fare > 0 AND {all_not_null(_DEPARTURE_KEY)} AND sample_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_DEPARTURE_KEY} ORDER BY sample_datetime DESC, id DESC) = 1
), changes AS (
    SELECT {_DEPARTURE_KEY}, fare, sample_datetime FROM {FRESH_FARES}
    QUALIFY row_number()
        OVER (PARTITION BY {_DEPARTURE_KEY} ORDER BY sample_datetime DESC, search_id DESC) = 1
)
SELECT {_DEPARTURE_KEY}, if(outcome = 'kept', old_fare, new_fare) AS fare,
       if(outcome = 'kept', old_day, new_day) AS sample_datetime, outcome,
       if(outcome = 'updated', old_fare, NULL) AS previous_fare
FROM (SELECT {_DEPARTURE_KEY}, t.fare AS old_fare, t.sample_datetime AS old_day,
             c.fare AS new_fare, c.sample_datetime AS new_day,
             CASE WHEN old_day IS NULL THEN 'inserted' WHEN new_day >= old_day THEN 'updated'
                  ELSE 'kept' END AS outcome
      FROM target t FULL JOIN changes c USING ({_DEPARTURE_KEY}))
"""

REFRESH_AVERAGE_FARES = f"""
SELECT {SERIES_KEY}, count(*) AS fare_count, {rounded_mean()} AS avg_fare,
       {rounded_mean("old_fare")} AS previous_avg_fare,
       CASE count(old_fare) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (SELECT *, if({_IS_OLD}, fare, NULL) AS old_fare FROM {PLAUSIBLE_FARE_ROWS}) GROUP BY {SERIES_KEY}
"""

REFRESH_BLACKOUT_REPORT = f"""
WITH earlier AS (SELECT {SERIES_KEY}, start_date, end_date FROM {periods(_OLD_FLAGS)}),
later AS (SELECT {SERIES_KEY}, start_date, end_date FROM {periods(FLAGGED_FARES)})
SELECT *, 'removed' AS outcome FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
"""
