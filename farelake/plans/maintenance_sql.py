"""DuckDB reference queries for the maintenance jobs."""

from farelake.plans.shared_sql import FARE_KEY, all_not_null

AUDIT_FARES = f"""
WITH checked AS (
    SELECT id, NOT ({all_not_null(FARE_KEY)}) AS missing_key,
           airline_id IS NOT NULL AND airline_id NOT IN (SELECT id FROM airline) AS unknown_airline,
           dept_arpt_id IS NOT NULL AND dept_arpt_id NOT IN (SELECT id FROM airport)
           OR arrv_arpt_id IS NOT NULL AND arrv_arpt_id NOT IN (SELECT id FROM airport)
               AS unknown_airport,
           cabin_id IS NOT NULL AND cabin_id NOT IN (SELECT id FROM cabin) AS unknown_cabin,
           fare IS NULL OR fare = 0 AS unreadable_fare,
           fare <> 0 AND (fare <= 50 OR fare >= 18000) AS implausible_fare,
           arrv_datetime < dept_datetime AS return_before_departure,
           dept_datetime < sample_datetime AS departure_before_sample
    FROM flight_availability
), failures AS (
    FROM checked UNPIVOT (fails FOR check_name IN (COLUMNS(* EXCLUDE (id)))) WHERE fails
)
SELECT check_name, count(id) AS failed_rows, min(id) AS first_id,
       (SELECT count(*) FROM flight_availability) AS total_rows
FROM (SELECT unnest(['missing_key', 'unknown_airline', 'unknown_airport', 'unknown_cabin',
                     'unreadable_fare', 'implausible_fare', 'return_before_departure',
                     'departure_before_sample']) AS check_name)
LEFT JOIN failures USING (check_name) GROUP BY check_name
"""

AUDIT_ZONE_CATALOGUE = """
WITH entries AS (FROM zone_airport WHERE zone_id IS NOT NULL),
cabins AS (FROM zone_cabin WHERE cabin_id = 1 AND is_valid = 1),
codes AS (SELECT zone_id, unnest([depart_airport_set, arrive_airport_set]) AS code FROM entries)
SELECT zone_id, 'no_zone' AS problem FROM entries ANTI JOIN zones ON id = zone_id
UNION SELECT zone_id, 'no_valid_cabin' FROM entries ANTI JOIN cabins USING (zone_id)
UNION SELECT zone_id, 'repeated_cabin' FROM cabins SEMI JOIN entries USING (zone_id)
      GROUP BY zone_id HAVING count(*) > 1
UNION SELECT zone_id, 'repeated_route' FROM (SELECT *, count(*) AS n FROM entries GROUP BY ALL)
      WHERE n > 1
UNION SELECT zone_id, 'unknown_airline' FROM entries ANTI JOIN airline ON id = airline_id
UNION SELECT zone_id, 'unknown_airport' FROM codes ANTI JOIN airport USING (code)
UNION SELECT zone_id, 'ambiguous_airport' FROM codes
      WHERE code IN (SELECT code FROM airport GROUP BY code HAVING count(*) > 1)
"""

DUPLICATE_FARE_KEYS = f"""
SELECT {FARE_KEY}, count(*) AS stored_rows, count(DISTINCT airline_id) AS airlines,
       count(DISTINCT sample_datetime) AS sample_days, min(id) AS first_id,
       first(fare ORDER BY id) AS first_fare,
       min(fare) FILTER (fare > 0) AS min_fare, max(fare) FILTER (fare > 0) AS max_fare
FROM flight_availability WHERE {all_not_null(FARE_KEY)} GROUP BY ALL HAVING count(*) > 1
"""

COMPACT_FARE_TABLE = """
SELECT coalesce(strftime(dept_datetime, '%Y-%m'), 'unknown') AS dept_month,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, min(kept_id) AS min_id,
       max(kept_id) AS max_id, coalesce(sum(fare), 0)::BIGINT AS fare_total
FROM (SELECT * EXCLUDE (id), min(id) AS kept_id, count(*) AS copies
      FROM flight_availability GROUP BY ALL)
GROUP BY dept_month
"""

REPAIR_FARE_REFERENCES = """
WITH possible AS (
    SELECT d.id AS dept_arpt_id, a.id AS arrv_arpt_id, list(DISTINCT zone_id) AS zone_ids
    FROM zone_airport JOIN airport d ON d.code = depart_airport_set
                      JOIN airport a ON a.code = arrive_airport_set
    WHERE zone_id IS NOT NULL GROUP BY ALL
)
FROM (SELECT f.id, f.cabin_id AS old_cabin_id,
             coalesce(f.cabin_id, (SELECT min(id) FROM cabin WHERE name = search_by_cabin_class))
                 AS cabin_id,
             f.currency_id AS old_currency_id,
             coalesce(f.currency_id, (SELECT min(c.id) FROM currency c WHERE code = 'USD'))
                 AS currency_id,
             f.zone_id AS old_zone_id,
             CASE WHEN zone_ids IS NULL OR list_contains(zone_ids, f.zone_id) THEN f.zone_id
                  ELSE list_min(zone_ids) END AS zone_id
      FROM flight_availability f LEFT JOIN possible USING (dept_arpt_id, arrv_arpt_id))
WHERE cabin_id IS DISTINCT FROM old_cabin_id OR currency_id IS DISTINCT FROM old_currency_id
   OR zone_id IS DISTINCT FROM old_zone_id
"""

ARCHIVE_DEPARTED_FARES = """
SELECT zone_id, count(*) AS rows_before, count(*) FILTER (departed) AS rows_archived,
       count(*) FILTER (NOT departed) AS rows_kept,
       coalesce(sum(fare) FILTER (departed), 0)::BIGINT AS archived_fare_total,
       coalesce(sum(fare) FILTER (NOT departed), 0)::BIGINT AS kept_fare_total,
       zone_id IS NOT NULL AND rows_before > 1000 AND rows_kept <= 1000 AS reopened
FROM (SELECT *, coalesce(dept_datetime < DATE '2024-02-14', false) AS departed
      FROM flight_availability)
GROUP BY zone_id
"""
