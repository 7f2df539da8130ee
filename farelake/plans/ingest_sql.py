"""DuckDB reference queries for the ingestion jobs."""

from farelake.plans.exchange_sql import EXPORT_LINES, RECORD_COLUMNS
from farelake.plans.shared_sql import (
    CANDIDATE_FARES,
    ELIGIBLE_ROUTES,
    FARE_KEY,
    RESOLVED_SEARCHES,
    SERIES_KEY,
    inserted,
    all_not_null,
    rounded_mean,
)

INGEST_FARES = f"""
SELECT id, search_id, step, {SERIES_KEY}, zone_id, currency_id, sample_datetime, dept_datetime,
       arrv_datetime, fare
FROM {inserted(CANDIDATE_FARES)}
"""

INSERTED_RECORDS = f"SELECT {RECORD_COLUMNS} FROM {inserted(CANDIDATE_FARES)}"

BACKFILL_FROM_EXPORTS = f"""
WITH completed AS (
    SELECT * EXCLUDE (id) REPLACE (
        coalesce(cabin_id, (SELECT min(c.id) FROM cabin c WHERE name = search_by_cabin_class))
            AS cabin_id,
        coalesce(fare, 0) AS fare)
    FROM {EXPORT_LINES}
), storable AS (FROM completed WHERE {all_not_null(FARE_KEY)} AND dept_datetime <> DATE '1900-01-01')
SELECT id, file_id, {SERIES_KEY}, zone_id, sample_datetime, dept_datetime, arrv_datetime, fare
FROM {inserted("storable", "file_id, line_no")}
"""

INSERTED_COUNTS = f"""
WITH judged AS (
    SELECT search_id, CASE WHEN list_contains(holders, airline_id) THEN 'same'
                           WHEN holders IS NOT NULL THEN 'other'
                           WHEN search_id > min(search_id) OVER (PARTITION BY {FARE_KEY})
                           THEN 'taken'
                           ELSE 'inserted' END AS outcome
    FROM {CANDIDATE_FARES}
    LEFT JOIN (SELECT {FARE_KEY}, list(DISTINCT airline_id) AS holders
               FROM flight_availability GROUP BY ALL) USING ({FARE_KEY})
)
SELECT search_id, count(outcome) AS observed,
       count(*) FILTER (outcome = 'same') AS stored_same_airline,
       count(*) FILTER (outcome = 'other') AS stored_other_airline,
       count(*) FILTER (outcome = 'taken') AS taken_earlier,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM searches LEFT JOIN judged USING (search_id) GROUP BY search_id
"""

RESUME_INGEST = f"""
SELECT run_id, search_count, rejected, coalesce(added, 0) AS inserted,
       coalesce(total, 0)::BIGINT AS fare_total
FROM (SELECT run_id, count(*) AS search_count, count(reason) AS rejected
      FROM {RESOLVED_SEARCHES} GROUP BY ALL)
LEFT JOIN (SELECT run_id, count(*) AS added, sum(fare) AS total
           FROM {inserted(CANDIDATE_FARES, "run_id, search_id, step")} GROUP BY ALL) USING (run_id)
"""

COLLECTION_CYCLE = f"""
WITH fares AS MATERIALIZED (
    SELECT airline_id, zone_id, fare, false AS is_new FROM flight_availability
    UNION ALL SELECT airline_id, zone_id, fare, true FROM {inserted(CANDIDATE_FARES)}
), sized AS (
    SELECT c.airline_id, zone_id,
           (SELECT count(*) FROM fares f WHERE f.zone_id = c.zone_id AND NOT is_new) AS old_rows,
           (SELECT count(*) FROM fares f WHERE f.zone_id = c.zone_id) AS all_rows
    FROM {ELIGIBLE_ROUTES} c
), trusted AS (FROM fares WHERE fare > 50 AND fare < 18000)
SELECT id AS airline_id,
       (SELECT count(*) FROM fares f WHERE f.airline_id = id AND is_new) AS inserted,
       (SELECT count(DISTINCT zone_id) FROM sized s WHERE s.airline_id = id AND old_rows <= 1000)
           AS open_zones_before,
       (SELECT count(DISTINCT zone_id) FROM sized s WHERE s.airline_id = id AND all_rows <= 1000)
           AS open_zones_after,
       (SELECT {rounded_mean()} FROM trusted t WHERE t.airline_id = id AND NOT is_new)
           AS avg_fare_before,
       (SELECT {rounded_mean()} FROM trusted t WHERE t.airline_id = id) AS avg_fare_after
FROM airline
"""
