"""DuckDB reference queries for the individual load stages."""

from farelake.plans.exchange_sql import EXPORT_LINES, RECORD_COLUMNS
from farelake.plans.shared_sql import (
    CANDIDATE_FARES,
    FARE_KEY,
    OBSERVATIONS,
    RESOLVED_SEARCHES,
    USABLE_STEPS,
    DATED_STEPS,
    inserted,
    parse_price,
)

_DATED_STEP_COLUMNS = "search_id, step, dept_datetime, arrv_datetime, imputed"
_CANDIDATE_COLUMNS = f"search_id, step, {FARE_KEY}, fare"

FIRST_MATCH = """
SELECT code, count(*) AS uses, (SELECT min(id) FROM airport a WHERE a.code = s.code) AS id
FROM (SELECT unnest([depart, arrive]) AS code FROM searches) s GROUP BY code
"""

RESOLVE_AIRLINE = f"SELECT search_id, airline_id, airline_name FROM {RESOLVED_SEARCHES}"

RESOLVE_AIRPORTS = f"SELECT search_id, depart, arrive, dept_arpt_id, arrv_arpt_id FROM {RESOLVED_SEARCHES}"

RESOLVE_CABIN = f"SELECT search_id, cabin, cabin_id FROM {RESOLVED_SEARCHES}"

RESOLVE_CURRENCY = f"SELECT search_id, currency_id FROM {RESOLVED_SEARCHES}"

RESOLVE_ZONE = f"SELECT search_id, depart, arrive, zone_id FROM {RESOLVED_SEARCHES}"

SPLIT_REJECTS = f"""
SELECT search_id, airline_id, depart, arrive, cabin, reason FROM {RESOLVED_SEARCHES} WHERE reason IS NOT NULL
"""

STAMP_SAMPLE_DAY = """
SELECT search_id, run_started_at::DATE AS sample_datetime,
       strftime(run_started_at, '%Y%m%d_%H%M%S') AS run_stamp
FROM searches
"""

SCAN_CAPTURES = """
SELECT search_id, step, file_id, saved_at, body FROM saved_files
WHERE kind = 'page' AND search_id IS NOT NULL AND step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id, step ORDER BY saved_at DESC, file_id DESC) = 1
"""

NORMALIZE_PRICES = f"""
SELECT label, {parse_price("label")} AS price
FROM (SELECT initial_label AS label FROM readings UNION SELECT updated_label FROM readings)
WHERE label IS NOT NULL
"""

FAILURE_CUTOFF = f"SELECT search_id, step FROM {USABLE_STEPS}"

IMPUTE_DATES = f"SELECT {_DATED_STEP_COLUMNS}, run_day FROM {DATED_STEPS}"

STOP_AT_AS_OF = (
    f"SELECT {_DATED_STEP_COLUMNS} FROM {DATED_STEPS} WHERE dept_datetime >= run_day"
)

DISTINCT_SEARCH_DATES = f"SELECT {_DATED_STEP_COLUMNS} FROM {OBSERVATIONS}"

DROP_SENTINEL_DATES = f"""
SELECT file_id, line_no::INT AS line_no, {FARE_KEY}, fare FROM {EXPORT_LINES}
WHERE dept_datetime <> DATE '1900-01-01'
"""

FIRST_PER_KEY = f"""
SELECT {_CANDIDATE_COLUMNS} FROM {CANDIDATE_FARES}
QUALIFY row_number() OVER (PARTITION BY {FARE_KEY} ORDER BY search_id, step) = 1
"""

NEW_FARES = (
    f"SELECT * FROM ({FIRST_PER_KEY}) ANTI JOIN flight_availability USING ({FARE_KEY})"
)

MAX_FARE_ID = "SELECT coalesce(max(id), 0) AS max_id FROM flight_availability"

ASSIGN_IDS = f"SELECT id, {_CANDIDATE_COLUMNS} FROM {inserted(CANDIDATE_FARES)}"

FARE_RECORD = f"""
SELECT * EXCLUDE (id)
FROM (SELECT search_id, step, {RECORD_COLUMNS} FROM (SELECT NULL AS id, * FROM {CANDIDATE_FARES}))
"""
