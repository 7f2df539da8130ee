"""DuckDB reference SQL for the expected output of `start_search_runs`."""

from farelake.plans.shared_sql import parse_csv_lines

START_SEARCH_RUNS = f"""
WITH lines AS (
    FROM {parse_csv_lines("search_list", first_line=1)}
    WHERE file_id IN (SELECT min(file_id) FROM saved_files WHERE kind = 'search_list'
                      GROUP BY file_name, body)
), headers AS (
    SELECT file_id, [trim(ltrim(f[1], chr(65279)), '"')] || f[2:] AS header
    FROM lines WHERE line_no = 1
)
SELECT file_id, line_no::INT AS line_no,
       (SELECT coalesce(max(search_id), 0) FROM searches)
           + row_number() OVER (ORDER BY file_id, line_no) AS search_id,
       (SELECT coalesce(max(run_id), 0) FROM searches)
           + dense_rank() OVER (ORDER BY file_id) AS run_id,
       TIMESTAMP '2024-02-14' AS run_started_at, 148::BIGINT AS airline_id,
       f[list_position(header, 'url')] AS url, f[list_position(header, 'depart')] AS depart,
       f[list_position(header, 'arrive')] AS arrive, f[list_position(header, 'cabin')] AS cabin,
       DATE '2024-11-06' AS outbound_date, DATE '2024-11-23' AS return_date
FROM lines JOIN headers USING (file_id)
WHERE line_no > 1 AND len(f) = len(header)
  AND list_sort([name FOR name IN header IF name IN ('url', 'depart', 'arrive', 'cabin')])
      = ['arrive', 'cabin', 'depart', 'url']
"""
