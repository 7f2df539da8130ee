"""DuckDB reference SQL for the expected output of the fare reports."""

from farelake.plans.shared_sql import (
    FARE_KEY,
    PLAUSIBLE_FARE_ROWS,
    PLAUSIBLE_DEPARTURES,
    SERIES_KEY,
    select_daily_fares,
    all_not_null,
    rounded_mean,
)

AVERAGE_FARE_REPORT = f"""
SELECT {SERIES_KEY}, {rounded_mean()} AS avg_fare FROM {PLAUSIBLE_FARE_ROWS}
WHERE airline_id = 150 GROUP BY ALL ORDER BY {SERIES_KEY}
"""

AVERAGE_FARE_ROLLUP = f"""
SELECT CASE grouping(airline_id, cabin_id, dept_arpt_id, arrv_arpt_id)
           WHEN 0 THEN 'route' WHEN 1 THEN 'origin' WHEN 3 THEN 'cabin' WHEN 7 THEN 'airline'
           ELSE 'all' END AS grain,
       airline_id, cabin_id, dept_arpt_id, arrv_arpt_id,
       count(*) AS fare_count, {rounded_mean()} AS avg_fare
FROM {PLAUSIBLE_FARE_ROWS}
GROUP BY ROLLUP (airline_id, cabin_id, dept_arpt_id, arrv_arpt_id) HAVING count(*) > 0
"""

MONTHLY_FARE_CALENDAR = f"""
SELECT {SERIES_KEY}, date_trunc('month', dept_datetime)::DATE AS dept_month, count(*) AS fare_count,
       count(DISTINCT dept_datetime) AS priced_dates, min(fare) AS min_fare,
       median(fare)::DOUBLE AS median_fare, max(fare) AS max_fare
FROM {PLAUSIBLE_DEPARTURES} GROUP BY ALL
"""

ROUTE_PRICE_SERIES = f"""
SELECT id, dept_arpt_id, arrv_arpt_id,
       row_number() OVER (PARTITION BY dept_arpt_id, arrv_arpt_id ORDER BY dept_datetime, id)
           AS seq_no,
       dept_datetime, airline_id, cabin_id, fare
FROM flight_availability WHERE {all_not_null("dept_arpt_id, arrv_arpt_id, dept_datetime")}
"""

ROLLING_FARE_TREND = f"""
WITH days AS MATERIALIZED {select_daily_fares()}
SELECT {SERIES_KEY}, d.dept_datetime, d.fare, avg(n.fare) AS trend_fare, count(*) AS trend_dates,
       min(n.fare) FILTER (abs(n.dept_datetime - d.dept_datetime) <= 3) AS nearby_fare,
       first(n.dept_datetime ORDER BY n.fare, n.dept_datetime)
           FILTER (abs(n.dept_datetime - d.dept_datetime) <= 3) AS nearby_date
FROM days d JOIN days n USING ({SERIES_KEY})
WHERE abs(n.dept_datetime - d.dept_datetime) <= 14 GROUP BY ALL
"""

FARE_HISTORY = f"""
WITH days AS (
    SELECT {SERIES_KEY}, dept_datetime, sample_datetime, min(fare) AS fare FROM flight_availability
    WHERE fare > 0 AND {all_not_null(f"{SERIES_KEY}, dept_datetime, sample_datetime")} GROUP BY ALL
), spells AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES_KEY}, dept_datetime ORDER BY sample_datetime)
         - row_number() OVER (PARTITION BY {SERIES_KEY}, dept_datetime, fare ORDER BY sample_datetime)
           AS spell
    FROM days
), versions AS (
    SELECT {SERIES_KEY}, dept_datetime, fare, spell, min(sample_datetime) AS valid_from,
           count(*) AS sample_days
    FROM spells GROUP BY ALL
)
SELECT {SERIES_KEY}, dept_datetime, valid_from, lead(valid_from) OVER w AS valid_to, fare, sample_days,
       fare - lag(fare) OVER w AS fare_change
FROM versions WINDOW w AS (PARTITION BY {SERIES_KEY}, dept_datetime ORDER BY valid_from)
"""

CHEAPEST_DATES = f"""
SELECT dept_arpt_id, arrv_arpt_id, cabin_id,
       (row_number() OVER (PARTITION BY dept_arpt_id, arrv_arpt_id, cabin_id
                           ORDER BY fare, dept_datetime))::INT AS place,
       dept_datetime, id, airline_id, fare
FROM (FROM {PLAUSIBLE_FARE_ROWS} WHERE dept_datetime >= DATE '2024-02-14' AND {all_not_null(FARE_KEY)}
      QUALIFY row_number() OVER (PARTITION BY {FARE_KEY} ORDER BY fare, id) = 1)
QUALIFY place <= 5
"""

CABIN_PREMIUM = f"""
WITH prices AS (
    SELECT {SERIES_KEY}, dept_datetime, min(fare) AS fare FROM {PLAUSIBLE_DEPARTURES} GROUP BY ALL
)
SELECT airline_id, dept_arpt_id, arrv_arpt_id, count(*) AS shared_dates,
       avg(b.fare - e.fare) AS avg_premium, sum(b.fare) / sum(e.fare) AS premium_ratio,
       count(*) FILTER (b.fare < e.fare) AS inverted_dates
FROM prices e JOIN prices b USING (airline_id, dept_arpt_id, arrv_arpt_id, dept_datetime)
WHERE e.cabin_id = 1 AND b.cabin_id = 2 GROUP BY ALL
"""

DIRECTION_GAP = f"""
WITH means AS (
    SELECT {SERIES_KEY}, {rounded_mean()} AS avg_fare FROM {PLAUSIBLE_FARE_ROWS}
    WHERE {all_not_null(SERIES_KEY)} AND dept_arpt_id <> arrv_arpt_id GROUP BY ALL
)
SELECT m.*, r.avg_fare AS reverse_avg_fare, round(m.avg_fare - r.avg_fare, 2) AS fare_gap
FROM means m LEFT JOIN means r
  ON r.airline_id = m.airline_id AND r.cabin_id = m.cabin_id
 AND r.dept_arpt_id = m.arrv_arpt_id AND r.arrv_arpt_id = m.dept_arpt_id
"""

AIRLINE_PRICE_RANKING = f"""
WITH prices AS (
    SELECT {SERIES_KEY}, dept_datetime, min(fare) AS fare FROM {PLAUSIBLE_DEPARTURES} GROUP BY ALL
), contested AS (
    SELECT {FARE_KEY}, min(fare) AS lowest FROM prices GROUP BY ALL HAVING count(*) > 1
)
SELECT *, (rank() OVER (PARTITION BY dept_arpt_id, arrv_arpt_id, cabin_id
                        ORDER BY cheapest_dates DESC))::INT AS place
FROM (SELECT {SERIES_KEY}, count(*) AS contested_dates,
             count(*) FILTER (fare = lowest) AS cheapest_dates, avg(fare - lowest) AS avg_excess
      FROM prices JOIN contested USING ({FARE_KEY}) GROUP BY ALL)
"""

LEAD_TIME_CURVE = f"""
SELECT airline_id, cabin_id, ((dept_datetime - sample_datetime) // 7)::INT AS lead_weeks,
       count(*) AS fare_count, count(DISTINCT (dept_arpt_id, arrv_arpt_id)) AS route_count,
       avg(share) AS relative_fare
FROM (SELECT *, fare / avg(fare) OVER (PARTITION BY {SERIES_KEY}) AS share
      FROM {PLAUSIBLE_DEPARTURES} WHERE dept_datetime >= sample_datetime)
GROUP BY ALL
"""

AIRLINE_NETWORK_ISLANDS = f"""
WITH RECURSIVE routes AS (
    SELECT airline_id, dept_arpt_id AS a, arrv_arpt_id AS b FROM {PLAUSIBLE_FARE_ROWS}
    WHERE airline_id IS NOT NULL AND a <> b
), links AS (
    SELECT airline_id, a, b FROM routes UNION SELECT airline_id, b, a FROM routes
), reach(airline_id, airport_id, a) AS (
    SELECT airline_id, a, a FROM links
    UNION SELECT airline_id, airport_id, b FROM reach JOIN links USING (airline_id, a)
)
SELECT *, rank() OVER (PARTITION BY airline_id ORDER BY island_size DESC, island_id) = 1 AS is_main
FROM (SELECT airline_id, airport_id, min(a) AS island_id, count(DISTINCT a) AS island_size
      FROM reach GROUP BY ALL)
"""
