"""DuckDB reference queries for the planning jobs."""

from farelake.plans.shared_sql import (
    ELIGIBLE_ROUTES,
    FULL_ZONES,
    OBSERVATIONS,
    SERIES_KEY,
    to_business_url,
    parse_csv_lines,
    select_daily_fares,
)

LATEST_PAGES = """(
    FROM route_pages QUALIFY row_number()
        OVER (PARTITION BY origin, destination ORDER BY opened_at DESC, page_id DESC) = 1)"""

INITIAL_SEARCH_COLUMNS = """
       'https://fares.example.com/search?q='
       || replace(url_encode(origin || ' to ' || destination), '%20', '+') || '&curr=USD' AS url,
       'Business' AS cabin, DATE '2024-11-06' AS outbound_date, DATE '2024-11-23' AS return_date"""

PLAN_SEARCHES = f"""
SELECT zone_id, origin, destination,
       CASE WHEN page_id IS NULL THEN 'no_page'
            WHEN coalesce(len([o FOR o IN airline_options IF contains(o, name)]), 0) = 0
            THEN 'no_airline'
            WHEN p.url IS NULL THEN 'no_url' ELSE 'planned' END AS status,
       if(status = 'planned', {to_business_url("p.url")}, NULL) AS url,
       if(status = 'planned', 'Business', NULL) AS cabin
FROM {ELIGIBLE_ROUTES} ANTI JOIN {FULL_ZONES} USING (zone_id)
JOIN airline ON id = airline_id AND name <> ''
LEFT JOIN {LATEST_PAGES} p USING (origin, destination)
WHERE airline_id = 148
"""

RETRY_FAILED_ROUTES = f"""
FROM (SELECT f[1] AS origin, f[2] AS destination, count(DISTINCT file_name) AS failed_lists,
             max(saved_at) AS last_failed_at
      FROM {parse_csv_lines("failed_routes")}
      WHERE len(f) = 2 AND f[1] IS NOT NULL AND f[2] IS NOT NULL GROUP BY ALL)
WHERE NOT EXISTS (
    FROM searches
    WHERE depart = origin AND arrive = destination AND run_started_at > last_failed_at)
"""

BUILD_SEARCH_URLS = f"""
SELECT *, {INITIAL_SEARCH_COLUMNS}
FROM (SELECT DISTINCT airline_id, depart_airport_set AS origin, arrive_airport_set AS destination
      FROM zone_airport)
WHERE airline_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
"""

MATCH_AIRLINE_OPTIONS = """
SELECT page_id, id AS airline_id, option_pos::INT AS option_pos, option_text,
       option_text = name AS is_exact
FROM (SELECT page_id, unnest(airline_options) AS option_text,
             generate_subscripts(airline_options, 1) AS option_pos FROM route_pages)
JOIN airline ON name <> '' AND contains(option_text, name)
QUALIFY row_number() OVER (PARTITION BY page_id, id ORDER BY option_pos) = 1
"""

DATE_SWEEP = """
SELECT search_id, step, outbound_date - step AS dept_datetime, return_date - step AS arrv_datetime
FROM (SELECT *, unnest(range(1, 351))::INT AS step FROM searches)
WHERE outbound_date - step >= run_started_at::DATE
"""

RECOLLECTION_LIST = f"""
SELECT search_id, dept_datetime,
       CASE WHEN o.step IS NULL THEN 'not_read' WHEN imputed THEN 'date_imputed'
            WHEN NOT price_ok THEN 'no_price' END AS reason
FROM ({DATE_SWEEP}) LEFT JOIN {OBSERVATIONS} o USING (search_id, dept_datetime)
WHERE search_id IN (SELECT search_id FROM readings) AND reason IS NOT NULL
"""

MISSING_DATE_RANGES = f"""
SELECT *, end_date - start_date + 1 AS missing_days,
       (SELECT count(DISTINCT dept_datetime) FROM flight_availability f
        WHERE f.airline_id = h.airline_id AND f.cabin_id = h.cabin_id
          AND f.dept_arpt_id = h.dept_arpt_id AND f.arrv_arpt_id = h.arrv_arpt_id
          AND dept_datetime BETWEEN start_date AND end_date) AS blocked_days
FROM (SELECT {SERIES_KEY}, dept_datetime + 1 AS start_date,
             lead(dept_datetime) OVER (PARTITION BY {SERIES_KEY} ORDER BY dept_datetime) - 1 AS end_date
      FROM {select_daily_fares()}) h
WHERE start_date <= end_date
"""

ZONE_SATURATION = """
SELECT zone_id,
       (SELECT count(*) FROM flight_availability f WHERE f.zone_id = z.zone_id) AS stored_rows,
       (SELECT count(*) > 1000 FROM flight_availability f WHERE f.zone_id = z.zone_id) AS saturated,
       zone_id IN (SELECT id FROM zones) AS in_catalogue
FROM (SELECT zone_id FROM flight_availability UNION SELECT id FROM zones) z
WHERE zone_id IS NOT NULL
"""

STALE_ZONES = """
SELECT zone_id, max(sample_datetime) FILTER (fare > 0) AS last_sampled,
       (DATE '2024-02-14' - last_sampled)::INT AS age_days,
       count(DISTINCT dept_datetime) FILTER (fare > 0 AND dept_datetime >= DATE '2024-02-14')
           AS future_dates,
       count(*) AS stored_rows, count(*) > 1000 AS saturated
FROM flight_availability WHERE zone_id IS NOT NULL
GROUP BY zone_id HAVING age_days IS NULL OR age_days > 90
"""
