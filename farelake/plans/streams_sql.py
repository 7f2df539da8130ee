"""DuckDB SQL for the expected results of the streaming jobs once all input has arrived."""

from farelake.plans.shared_sql import (
    ABANDONED_SEARCHES,
    ACCEPTED_SEARCHES,
    PARSED_READINGS,
    PLAUSIBLE_FARE_ROWS,
    SERIES_KEY,
    all_not_null,
    rounded_mean,
)

CURRENT_AVERAGES = f"""
SELECT {SERIES_KEY}, count(*) AS fare_count, {rounded_mean()} AS avg_fare,
       max(sample_datetime) AS last_sampled
FROM {PLAUSIBLE_FARE_ROWS} GROUP BY ALL
"""

LATEST_PRICES = f"""
SELECT airline_id, depart, arrive, cabin, dept_date AS dept_datetime, fare, captured_at,
       search_id, step
FROM {PARSED_READINGS} JOIN searches USING (search_id)
WHERE nav_ok AND fare > 0 AND {all_not_null("airline_id, depart, arrive, cabin, dept_date")}
QUALIFY row_number() OVER (PARTITION BY airline_id, depart, arrive, cabin, dept_date
                           ORDER BY captured_at DESC, search_id DESC, step DESC) = 1
"""

BLACKOUT_ALERTS = f"""
SELECT search_id, step, {SERIES_KEY}, dept_date AS dept_datetime, fare, stored_mean
FROM {PARSED_READINGS} JOIN {ACCEPTED_SEARCHES} USING (search_id)
JOIN (SELECT {SERIES_KEY}, sum(fare)::DOUBLE / count(*) AS stored_mean FROM {PLAUSIBLE_FARE_ROWS} GROUP BY ALL)
     USING ({SERIES_KEY})
WHERE nav_ok AND dept_date IS NOT NULL AND fare > stored_mean * 1.2::DOUBLE
"""

SEARCH_STATUS = f"""
SELECT search_id, abandoned_at_step, count(*) FILTER (counted AND nav_ok) AS good_steps,
       count(*) FILTER (counted AND NOT nav_ok) AS failed_steps,
       count(*) FILTER (NOT counted) AS ignored_steps
FROM (SELECT DISTINCT search_id, step, nav_ok, abandoned_at_step,
             coalesce(step <= abandoned_at_step, true) AS counted
      FROM readings LEFT JOIN {ABANDONED_SEARCHES} USING (search_id))
GROUP BY ALL
"""

COLLECTOR_HEALTH = f"""
SELECT airline_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS reading_count,
       count(*) FILTER (NOT nav_ok) AS failed_clicks,
       count(*) FILTER (nav_ok AND NOT price_ok) AS unpriced,
       count(*) FILTER (received_at > captured_at + INTERVAL 1 HOUR) AS late
FROM {PARSED_READINGS} LEFT JOIN searches USING (search_id) GROUP BY ALL
"""

ROUTE_SESSIONS = """
WITH timed AS (
    SELECT depart, arrive, search_id, captured_at,
           lag(captured_at) OVER (PARTITION BY depart, arrive ORDER BY captured_at) AS previous
    FROM (SELECT DISTINCT search_id, step, captured_at FROM readings)
    JOIN searches USING (search_id)
    WHERE depart IS NOT NULL AND arrive IS NOT NULL
)
SELECT depart, arrive, min(captured_at) AS first_at, max(captured_at) AS last_at,
       count(*) AS reading_count, count(DISTINCT search_id) AS search_count
FROM (SELECT *, count(*) FILTER (captured_at > previous + INTERVAL 10 MINUTE)
                OVER (PARTITION BY depart, arrive ORDER BY captured_at) AS pauses
      FROM timed)
GROUP BY depart, arrive, pauses
"""

SILENT_SEARCHES = """
SELECT search_id, run_id, airline_id, depart, arrive, deadline
FROM (SELECT *, run_started_at + INTERVAL 2 HOUR AS deadline FROM searches) s
WHERE NOT EXISTS (FROM readings r WHERE r.search_id = s.search_id AND nav_ok
                  AND captured_at BETWEEN run_started_at AND deadline)
  AND NOT EXISTS (FROM saved_files f WHERE f.search_id = s.search_id AND kind = 'page'
                  AND saved_at BETWEEN run_started_at AND deadline)
"""
