"""DuckDB SQL fragments shared by the reference queries.

The queries implement the business rules directly, using recursion and subqueries, and are not
designed to scale. This makes them an independent check of the Spark plans.
"""

SERIES_KEY = "airline_id, dept_arpt_id, arrv_arpt_id, cabin_id"
FARE_KEY = "dept_datetime, dept_arpt_id, arrv_arpt_id, cabin_id"

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"


def all_not_null(columns: str) -> str:
    """Build a predicate that requires all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def rounded_mean(column: str = "fare") -> str:
    """Build an aggregate expression for the mean, rounded half up to two decimal places."""
    return f"((200 * sum({column}) + count({column})) // (2 * count({column})))::DOUBLE / 100"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_price(label: str) -> str:
    """Build an expression that parses a price label into whole dollars, or null if invalid."""
    amount = _strip_whitespace(f"replace({label}, 'US dollars', '')")
    return rf"""CASE WHEN regexp_full_match({amount}, '[0-9]{{1,15}}(\.[0-9]+)?')
        THEN TRY_CAST(split_part({amount}, '.', 1) AS BIGINT) END"""


def parse_date(text: str) -> str:
    """Build an expression that parses a string into a date, or null if invalid."""
    trimmed = _strip_whitespace(text)
    part_pattern = "[0-9]{1,2}"
    return f"""CASE
        WHEN regexp_matches({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-{part_pattern}-{part_pattern}( [0-9]{{2}}(:[0-5][0-9]){{2}})?')
        THEN try_strptime({trimmed}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
        WHEN regexp_full_match({trimmed}, '{part_pattern}-{part_pattern}-[0-9]{{4}}')
        THEN try_strptime({trimmed}, '%d-%m-%Y')::DATE END"""


def to_business_url(url: str) -> str:
    """Build an expression that rewrites a URL's `tfs` parameter to select the Business cabin."""
    return rf"""regexp_extract({url}, '^[^?#]*\??')
        || array_to_string([
               CASE WHEN starts_with(piece, 'tfs=') THEN replace(piece, 'SAF', 'SAN') ELSE piece END
               FOR piece IN string_split(regexp_extract({url}, '^[^?#]*\?([^#]*)', 1), '&')], '&')
        || regexp_extract({url}, '(?s)#.*')"""


def select_daily_fares(source: str = "flight_availability") -> str:
    """Build a subquery for the positive fare with the lowest id per series and departure date."""
    return f"""(
    SELECT {SERIES_KEY}, dept_datetime, id, fare FROM {source}
    WHERE fare > 0 AND {all_not_null(SERIES_KEY)} AND dept_datetime IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY {SERIES_KEY}, dept_datetime))"""


def flag_blackouts(
    source: str, group_key: str = SERIES_KEY, factor: str = "1.2"
) -> str:
    """Build a subquery that adds the group mean and an `is_blackout` flag to daily fares."""
    return f"""(
    SELECT *, (sum(fare) OVER w)::DOUBLE / count(*) OVER w AS series_mean,
           fare > series_mean * {factor}::DOUBLE AS is_blackout
    FROM {source} WINDOW w AS (PARTITION BY {group_key}))"""


def periods(flagged_fares: str, group_key: str = SERIES_KEY) -> str:
    """Build a gaps-and-islands subquery that groups consecutive blackout rows into periods."""
    return f"""(
    SELECT {group_key}, min(dept_datetime) AS start_date, max(dept_datetime) AS end_date,
           count(*) AS priced_dates, max(fare) AS peak_price,
           first(dept_datetime ORDER BY fare DESC, dept_datetime) AS peak_date
    FROM (SELECT *, row_number() OVER (PARTITION BY {group_key} ORDER BY dept_datetime)
                  - row_number() OVER (PARTITION BY {group_key}, is_blackout ORDER BY dept_datetime)
                    AS run
          FROM {flagged_fares})
    WHERE is_blackout GROUP BY {group_key}, run)"""


def summarize_blackouts(flagged_fares: str, group_key: str = SERIES_KEY) -> str:
    """Build a subquery for each group's blackout periods, peak fare and mean non-blackout fare."""
    return f"""(
    WITH marked AS MATERIALIZED {flagged_fares}
    SELECT {group_key}, coalesce(spans, []) AS blackout_periods, peak_price,
           avg_price_excluding_blackout
    FROM (SELECT {group_key}, max(fare) FILTER (is_blackout) AS peak_price,
                 avg(fare) FILTER (NOT is_blackout) AS avg_price_excluding_blackout
          FROM marked GROUP BY ALL)
    LEFT JOIN (SELECT {group_key}, list(struct_pack(start_date, end_date) ORDER BY start_date) AS spans
               FROM {periods("marked", group_key)} GROUP BY ALL) USING ({group_key}))"""


def inserted(candidates: str, order_by: str = "search_id, step") -> str:
    """Build a subquery that keeps the first candidate per new fare key and assigns it an id."""
    return f"""(
    SELECT (SELECT coalesce(max(id), 0) FROM flight_availability)
           + row_number() OVER (ORDER BY {order_by}) AS id, *
    FROM (FROM {candidates} ANTI JOIN flight_availability USING ({FARE_KEY})
          QUALIFY row_number() OVER (PARTITION BY {FARE_KEY} ORDER BY {order_by}) = 1))"""


PLAUSIBLE_FARE_ROWS = "(FROM flight_availability WHERE fare > 50 AND fare < 18000)"
PLAUSIBLE_DEPARTURES = f"(FROM {PLAUSIBLE_FARE_ROWS} WHERE {all_not_null(SERIES_KEY)} AND dept_datetime IS NOT NULL)"
FLAGGED_FARES = flag_blackouts(select_daily_fares())

RESOLVED_SEARCHES = """(
    SELECT *, CASE WHEN coalesce(airline_name, '') = '' THEN 'airline'
                   WHEN dept_arpt_id IS NULL OR arrv_arpt_id IS NULL THEN 'airport'
                   WHEN cabin_id IS NULL THEN 'cabin'
                   WHEN currency_id IS NULL THEN 'currency' END AS reason
    FROM (SELECT s.*, run_started_at::DATE AS sample_datetime,
                 (SELECT name FROM airline WHERE id = s.airline_id) AS airline_name,
                 (SELECT min(id) FROM airport WHERE code = s.depart) AS dept_arpt_id,
                 (SELECT min(id) FROM airport WHERE code = s.arrive) AS arrv_arpt_id,
                 (SELECT min(id) FROM cabin c WHERE c.name = s.cabin) AS cabin_id,
                 (SELECT min(id) FROM currency WHERE code = 'USD') AS currency_id,
                 (SELECT min(zone_id) FROM zone_airport
                  WHERE depart_airport_set = s.depart AND arrive_airport_set = s.arrive) AS zone_id
          FROM searches s))"""
ACCEPTED_SEARCHES = f"(FROM {RESOLVED_SEARCHES} WHERE reason IS NULL)"

PARSED_READINGS = f"""(
    SELECT *, initial_price IS NOT NULL AS price_ok,
           CASE WHEN initial_price IS NULL THEN 0
                WHEN updated_price < initial_price THEN updated_price
                ELSE initial_price END AS fare,
           dept_date IS NOT NULL AND return_date IS NOT NULL AS dates_ok
    FROM (SELECT DISTINCT *,
                 {parse_price("initial_label")} AS initial_price,
                 {parse_price("updated_label")} AS updated_price,
                 {parse_date("depart_text")} AS dept_date,
                 {parse_date("return_text")} AS return_date
          FROM readings))"""

ABANDONED_SEARCHES = """(
    SELECT search_id, min(step) AS abandoned_at_step
    FROM (SELECT * FROM (SELECT DISTINCT search_id, step, nav_ok FROM readings)
          QUALIFY count_if(NOT nav_ok)
              OVER (PARTITION BY search_id ORDER BY step ROWS 2 PRECEDING) = 3)
    GROUP BY search_id)"""

USABLE_STEPS = f"""(
    FROM {PARSED_READINGS} LEFT JOIN {ABANDONED_SEARCHES} USING (search_id)
    WHERE nav_ok AND (abandoned_at_step IS NULL OR step < abandoned_at_step))"""

DATED_STEPS = f"""(
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY step) AS n FROM {USABLE_STEPS}
    ), walk(search_id, n, run_day, last_read, imputed, dept_datetime) AS (
        SELECT search_id, 0::BIGINT, run_started_at::DATE AS today, NULL::DATE, true, today + 1
        FROM searches
        UNION ALL
        SELECT u.search_id, u.n, run_day, if(dates_ok, dept_date, last_read),
               NOT (dates_ok AND dept_date IS DISTINCT FROM last_read),
               if(dates_ok AND dept_date IS DISTINCT FROM last_read, dept_date, dept_datetime - 1)
        FROM walk w JOIN usable u ON u.search_id = w.search_id AND u.n = w.n + 1
    )
    SELECT search_id, dept_datetime, step, if(imputed, dept_datetime, return_date) AS arrv_datetime,
           imputed, fare, price_ok, run_day
    FROM walk JOIN usable USING (search_id, n))"""

OBSERVATIONS = f"""(
    SELECT * EXCLUDE (run_day) FROM {DATED_STEPS} WHERE dept_datetime >= run_day
    QUALIFY step = min(step) OVER (PARTITION BY search_id, dept_datetime))"""

CANDIDATE_FARES = f"(FROM {OBSERVATIONS} JOIN {ACCEPTED_SEARCHES} USING (search_id))"
FRESH_FARES = f"(FROM {CANDIDATE_FARES} WHERE fare > 0 AND NOT imputed)"

ELIGIBLE_ROUTES = """(
    SELECT a.zone_id, airline_id, depart_airport_set AS origin, arrive_airport_set AS destination
    FROM zone_airport a JOIN zones z ON z.id = a.zone_id JOIN zone_cabin c ON c.zone_id = z.id
    WHERE min_stops = 0 AND max_stops = 0 AND zone_category_id IN (1, 2)
      AND cabin_id = 1 AND is_valid = 1)"""

FULL_ZONES = (
    "(SELECT zone_id FROM flight_availability GROUP BY zone_id HAVING count(*) > 1000)"
)


def parse_csv_lines(kind: str, first_line: int = 2) -> str:
    """Build a subquery that parses each line of the saved `kind` CSV files into field list `f`."""
    return rf"""(
    SELECT file_id, file_name, saved_at, line_no,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM (SELECT file_id, file_name, saved_at, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines
                FROM saved_files WHERE kind = '{kind}'))
    WHERE line_no >= {first_line} AND line <> '')"""
