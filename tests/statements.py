"""Look up the reference SQL statement for a job."""

from importlib import import_module
from importlib.util import find_spec

from farelake.cli import JOBS
from farelake.plans import estimates_sql, ingest_sql, report_steps_sql, streams_sql

# Explicit mappings for statements that can't be looked up by job name.
SQL_BY_JOB = {
    "append_fares": ingest_sql.INSERTED_RECORDS,
    "approx_busiest_routes": estimates_sql.BUSIEST_ROUTES,
    "collection_cycle": ingest_sql.COLLECTION_CYCLE,
    "resume_ingest": ingest_sql.RESUME_INGEST,
    "stream_average_fares": streams_sql.CURRENT_AVERAGES,
    "stream_blackout_alerts": streams_sql.BLACKOUT_ALERTS,
    "stream_collector_health": streams_sql.COLLECTOR_HEALTH,
    "stream_failure_cutoff": streams_sql.SEARCH_STATUS,
    "stream_ingest_fares": ingest_sql.INGEST_FARES,
    "stream_latest_prices": streams_sql.LATEST_PRICES,
    "stream_route_sessions": streams_sql.ROUTE_SESSIONS,
    "stream_silent_searches": streams_sql.SILENT_SEARCHES,
    "write_report": report_steps_sql.AVERAGE_FARE,
}


def get_reference_sql(job_name: str) -> str | None:
    sql_module = f"{JOBS[job_name].__module__}_sql"
    default_sql = (
        getattr(import_module(sql_module), job_name.upper(), None)
        if find_spec(sql_module)
        else None
    )
    return SQL_BY_JOB.get(job_name, default_sql)
