"""DuckDB reference queries for the jobs that process readings and searches."""

from farelake.plans.shared_sql import OBSERVATIONS, PARSED_READINGS, RESOLVED_SEARCHES

SETTLE_PRICES = f"""
SELECT search_id, step, initial_price, updated_price, fare, price_ok FROM {PARSED_READINGS}
"""

NORMALIZE_DATES = (
    f"SELECT search_id, step, dept_date, return_date, dates_ok FROM {PARSED_READINGS}"
)

COLLECT_OBSERVATIONS = f"SELECT * FROM {OBSERVATIONS}"

UNREADABLE_LABEL_SHAPES = f"""
SELECT regexp_replace(label, '[0-9]+', '9', 'g') AS shape, count(*) AS label_count,
       count(DISTINCT search_id) AS search_count,
       min(captured_at)::DATE AS first_seen, max(captured_at)::DATE AS last_seen
FROM (SELECT search_id, captured_at, unnest([initial_label, updated_label]) AS label,
             unnest([initial_price, updated_price]) AS price FROM {PARSED_READINGS})
WHERE label IS NOT NULL AND price IS NULL GROUP BY shape
"""

RESOLVE_SEARCHES = f"""
SELECT search_id, airline_name, dept_arpt_id, arrv_arpt_id, cabin_id, currency_id, zone_id, reason
FROM {RESOLVED_SEARCHES}
"""

RUN_SUMMARY = f"""
SELECT *, failed = 0 AS route_passed, sum(failed) OVER (PARTITION BY run_id) = 0 AS run_passed
FROM (SELECT run_id, depart, arrive, count(*) - count(reason) AS passed, count(reason) AS failed
      FROM {RESOLVED_SEARCHES} GROUP BY ALL)
"""
