"""DuckDB reference query for the only estimation job with an exact result."""

BUSIEST_ROUTES = """
SELECT dept_arpt_id, arrv_arpt_id, count(*) AS row_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM flight_availability WHERE dept_arpt_id IS NOT NULL AND arrv_arpt_id IS NOT NULL
GROUP BY dept_arpt_id, arrv_arpt_id QUALIFY row_estimate >= 0.002 * total_rows
"""
