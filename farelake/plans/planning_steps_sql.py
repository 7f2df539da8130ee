"""DuckDB reference queries for the individual planning stages."""

from farelake.plans.planning_sql import (
    LATEST_PAGES,
    MATCH_AIRLINE_OPTIONS,
    INITIAL_SEARCH_COLUMNS,
    PLAN_SEARCHES,
)
from farelake.plans.shared_sql import ELIGIBLE_ROUTES, FULL_ZONES

ZONE_PREDICATES = f"SELECT *, count(*) AS listings FROM {ELIGIBLE_ROUTES} GROUP BY ALL"

ZONE_CATALOGUE = f"SELECT * FROM {ELIGIBLE_ROUTES}"

SATURATED_ZONES = """
SELECT zone_id, count(*) AS stored_rows FROM flight_availability
WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING stored_rows > 1000
"""

UNSATURATED_ZONES = (
    f"SELECT * FROM {ELIGIBLE_ROUTES} ANTI JOIN {FULL_ZONES} USING (zone_id)"
)

SEARCH_PLAN = f"SELECT *, {INITIAL_SEARCH_COLUMNS} FROM ({UNSATURATED_ZONES})"

MATCH_AIRLINE_OPTION = f"""
SELECT DISTINCT airline_id, origin, destination, option_pos, option_text
FROM {ELIGIBLE_ROUTES} LEFT JOIN {LATEST_PAGES} USING (origin, destination)
LEFT JOIN ({MATCH_AIRLINE_OPTIONS}) USING (page_id, airline_id)
"""

WRITE_WORK_LISTS = f"""
WITH planned AS ({PLAN_SEARCHES})
SELECT if(status = 'planned', 'search_list', 'failed_routes') AS list_name,
       origin, destination, url, cabin FROM planned
UNION ALL SELECT 'routes', origin, destination, NULL, NULL FROM planned
"""
