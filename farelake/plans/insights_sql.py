"""DuckDB reference queries for the blackout and price drift jobs."""

from farelake.plans.shared_sql import (
    CANDIDATE_FARES,
    FLAGGED_FARES,
    FRESH_FARES,
    SERIES_KEY,
    select_daily_fares,
    flag_blackouts,
    summarize_blackouts,
    periods,
)

_SERIES_JOIN_CONDITION = " AND ".join(
    f"a.{column} = b.{column}" for column in SERIES_KEY.split(", ")
)
_TRIAL_KEY = f"{SERIES_KEY}, markup_percent"

BLACKOUT_FLAGS = f"SELECT * FROM {FLAGGED_FARES}"

BLACKOUT_PERIODS = f"SELECT * FROM {periods(FLAGGED_FARES)}"

BLACKOUT_REPORT = f"SELECT * FROM {summarize_blackouts(FLAGGED_FARES)}"

SEARCH_INSIGHTS = f"""
SELECT search_id, depart, arrive, blackout_periods, peak_price, avg_price_excluding_blackout
FROM {summarize_blackouts(flag_blackouts(f"(FROM {CANDIDATE_FARES} WHERE fare > 0)", "search_id"), "search_id")}
JOIN searches USING (search_id)
"""

BLACKOUT_CALENDAR = f"""
SELECT airline_id, dept_datetime, count(*) AS priced_series,
       count(*) FILTER (is_blackout) AS blackout_series, avg(is_blackout::INT) AS blackout_share
FROM {FLAGGED_FARES} GROUP BY ALL
"""

BLACKOUT_THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT *, unnest([10, 20, 30, 50]) AS markup_percent, unnest([1.1, 1.2, 1.3, 1.5]) AS factor
    FROM {select_daily_fares()}
), marked AS MATERIALIZED {flag_blackouts("trials", _TRIAL_KEY, "factor")}
SELECT airline_id, markup_percent, blackout_dates, coalesce(runs, 0) AS period_count,
       affected_series, off_peak_fare
FROM (SELECT airline_id, markup_percent, count(*) FILTER (is_blackout) AS blackout_dates,
             count(DISTINCT ({SERIES_KEY})) FILTER (is_blackout) AS affected_series,
             avg(fare) FILTER (NOT is_blackout) AS off_peak_fare
      FROM marked GROUP BY ALL)
LEFT JOIN (SELECT airline_id, markup_percent, count(*) AS runs
           FROM {periods("marked", _TRIAL_KEY)} GROUP BY ALL) USING (airline_id, markup_percent)
"""

SETTLED_OFF_PEAK_PRICE = f"""
WITH RECURSIVE trimmed AS (
    SELECT {SERIES_KEY}, 0 AS rounds, count(*) AS dates, list(fare) AS fares FROM {select_daily_fares()} GROUP BY ALL
    UNION ALL
    SELECT {SERIES_KEY}, rounds + 1, dates, [fare FOR fare IN fares IF fare <= threshold]
    FROM (SELECT *, list_sum(fares)::DOUBLE / len(fares) * 1.2::DOUBLE AS threshold FROM trimmed)
    WHERE list_max(fares) > threshold
)
SELECT {SERIES_KEY}, rounds, dates - len(fares) AS removed_dates, len(fares) AS remaining_dates,
       list_avg(fares) AS off_peak_price
FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY {SERIES_KEY})
"""

CONFIRM_BLACKOUTS = f"""
WITH marked AS MATERIALIZED {FLAGGED_FARES}
SELECT a.airline_id, a.dept_arpt_id, a.arrv_arpt_id, a.cabin_id, start_date, end_date,
       count(fare) AS fresh_prices,
       count(*) FILTER (fare > series_mean * 1.2::DOUBLE) AS still_high,
       max(fare) AS fresh_peak
FROM (FROM {periods("marked")}
      JOIN (SELECT DISTINCT {SERIES_KEY}, series_mean FROM marked) USING ({SERIES_KEY})) a
LEFT JOIN {FRESH_FARES} b ON {_SERIES_JOIN_CONDITION} AND dept_datetime BETWEEN start_date AND end_date
GROUP BY ALL
"""

PRICE_DRIFT = f"""
SELECT search_id, a.dept_datetime, a.fare, b.id AS stored_id, b.dept_datetime AS stored_date,
       b.fare AS stored_fare, a.fare - b.fare AS drift
FROM {FRESH_FARES} a LEFT JOIN (FROM flight_availability WHERE fare > 0) b
  ON {_SERIES_JOIN_CONDITION} AND b.sample_datetime <= a.sample_datetime
 AND b.dept_datetime BETWEEN a.dept_datetime - 7 AND a.dept_datetime
QUALIFY row_number() OVER (PARTITION BY search_id, a.dept_datetime
                           ORDER BY b.dept_datetime DESC, b.sample_datetime DESC, b.id DESC) = 1
"""
