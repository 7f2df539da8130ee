"""DuckDB reference queries for the search list and export jobs."""

from farelake.plans.shared_sql import CANDIDATE_FARES, parse_csv_lines, parse_date


def _parse_bigint(field_index: int) -> str:
    return f"if(regexp_full_match(f[{field_index}], '-?[0-9]+'), TRY_CAST(f[{field_index}] AS BIGINT), NULL)"


RECORD_COLUMNS = """
       id, airline_id, dept_arpt_id, arrv_arpt_id, sample_datetime, cabin AS search_by_cabin_class,
       dept_datetime, arrv_datetime, '2301' AS fare_class, fare, NULL::VARCHAR AS aircraft,
       1 AS flight_number1, 0 AS flight_number2, 0 AS flight_number3, 0 AS flight_number4,
       airline_name AS operating_airline1, NULL::VARCHAR AS operating_airline2,
       NULL::VARCHAR AS operating_airline3, NULL::VARCHAR AS operating_airline4,
       0::BIGINT AS connecting_arpt1, 0::BIGINT AS connecting_arpt2, 0::BIGINT AS connecting_arpt3,
       0 AS stops1, 0 AS stops2, 0 AS stops3, 0 AS stops4, NULL::VARCHAR AS availability_comment,
       0 AS economy_seat_available, NULL::BIGINT AS economy_fare,
       0 AS executive_seat_available, 0::BIGINT AS executive_fare,
       1 AS intl_economy_lowest_avail, 0 AS intl_economy_flexible_avail,
       0 AS intl_executive_lowest_avail, 0 AS intl_executive_flexible_avail,
       0::BIGINT AS economy_fare1, 0::BIGINT AS economy_fare2, 0::BIGINT AS economy_fare3,
       0::BIGINT AS economy_fare4, 0::BIGINT AS economy_fare5,
       0::BIGINT AS executive_fare1, 0::BIGINT AS executive_fare2,
       airline_name, currency_id, zone_id, cabin_id"""

EXPORT_OBSERVATIONS = f"""
SELECT * RENAME (fare AS price)
FROM (SELECT run_stamp, search_id, {RECORD_COLUMNS}
      FROM (SELECT *, strftime(run_started_at, '%Y%m%d_%H%M%S') AS run_stamp,
                   row_number() OVER (ORDER BY run_stamp, search_id, step) AS id
            FROM {CANDIDATE_FARES}))
"""

LOAD_SEARCH_LISTS = f"""
SELECT file_id, f[1] AS url, f[2] AS depart, f[3] AS arrive, f[4] AS cabin,
       CASE WHEN f IS NULL THEN 'malformed' WHEN list_count(f) < 4 THEN 'incomplete'
            ELSE 'ok' END AS status
FROM (SELECT file_id, if(len(f) = 4, f, NULL) AS f FROM {parse_csv_lines("search_list")})
"""

EXPORT_LINES = f"""(
    SELECT file_id, line_no, len(f)::INT AS layout, {_parse_bigint(1)} AS id, {_parse_bigint(2)} AS airline_id,
           {_parse_bigint(3)} AS dept_arpt_id, {_parse_bigint(4)} AS arrv_arpt_id,
           {parse_date("f[5]")} AS sample_datetime, f[6] AS search_by_cabin_class,
           {parse_date("f[7]")} AS dept_datetime, {parse_date("f[8]")} AS arrv_datetime,
           {_parse_bigint(10)} AS fare, f[43] AS airline_name, {_parse_bigint(44)} AS currency_id,
           {_parse_bigint(45)} AS zone_id, {_parse_bigint(46)} AS cabin_id
    FROM {parse_csv_lines("export")} WHERE len(f) IN (43, 46))"""

LOAD_EXPORTS = f"SELECT * EXCLUDE (line_no) FROM {EXPORT_LINES}"
