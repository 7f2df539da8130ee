"""Builders for small input tables and readers for job output. All data is synthetic."""

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.schemas import TABLE_SCHEMAS

RUN_START = datetime(2024, 1, 31, 8, 30)
RUN_DAY = RUN_START.date()

LOOKUPS = {
    "airline": [{"id": 148, "name": "Blue"}, {"id": 150, "name": ' Rouge, "Aérea"\\ '}],
    "airport": [
        {"id": 9, "code": "AAA"},
        {"id": 1, "code": "AAA"},
        {"id": 2, "code": "BBB"},
        {"id": 3, "code": "CCC"},
    ],
    "cabin": [{"id": 1, "name": "Economy"}, {"id": 2, "name": "Business"}],
    "currency": [{"id": 6, "code": "USD"}, {"id": 4, "code": "USD"}],
}


def day(offset: int) -> date:
    """Return the date `offset` days after RUN_DAY."""
    return RUN_DAY + timedelta(days=offset)


def fare(
    fare_id: int, departure_offset: int | None, price: int | None, **overrides
) -> dict:
    return {
        "id": fare_id,
        "airline_id": 150,
        "dept_arpt_id": 1,
        "arrv_arpt_id": 2,
        "cabin_id": 1,
        "sample_datetime": day(-100),
        "dept_datetime": None if departure_offset is None else day(departure_offset),
        "fare": price,
    } | overrides


def assign_ids(fares: list[dict]) -> list[dict]:
    """Return the fares with sequential IDs starting at 1."""
    return [row | {"id": fare_id} for fare_id, row in enumerate(fares, start=1)]


def search(search_id: int, **overrides) -> dict:
    return {
        "search_id": search_id,
        "run_id": 1,
        "run_started_at": RUN_START,
        "airline_id": 150,
        "depart": "AAA",
        "arrive": "BBB",
        "cabin": "Economy",
    } | overrides


def reading(
    search_id: int,
    step: int,
    departure_offset: int | None,
    price: int = 100,
    **overrides,
) -> dict:
    captured_at = overrides.get("captured_at", RUN_START + timedelta(seconds=step))
    return {
        "search_id": search_id,
        "step": step,
        "captured_at": captured_at,
        "received_at": captured_at,
        "nav_ok": True,
        "depart_text": None if departure_offset is None else str(day(departure_offset)),
        "return_text": (
            None if departure_offset is None else str(day(departure_offset + 7))
        ),
        "initial_label": f"{price} US dollars",
    } | overrides


def saved_file(file_id: int, kind: str, body: str | None, **overrides) -> dict:
    metadata = {"file_id": file_id, "kind": kind, "file_name": f"{kind}_{file_id}"}
    return metadata | {"saved_at": RUN_START, "body": body} | overrides


def zone_route(
    zone_id: int, origin: str = "AAA", destination: str = "BBB", **overrides
) -> dict:
    airport_sets = {"depart_airport_set": origin, "arrive_airport_set": destination}
    return (
        {"zone_id": zone_id, "airline_id": 148, "min_stops": 0, "max_stops": 0}
        | airport_sets
        | overrides
    )


def build_catalogue_tables(routes: list[dict]) -> dict[str, list[dict]]:
    """Build the three catalogue tables so that every zone in `routes` is eligible."""
    zone_ids = sorted({route["zone_id"] for route in routes})
    return {
        "zones": [{"id": zone_id, "zone_category_id": 1} for zone_id in zone_ids],
        "zone_cabin": [
            {"zone_id": zone_id, "cabin_id": 1, "is_valid": 1} for zone_id in zone_ids
        ],
        "zone_airport": routes,
    }


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name in TABLE_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV files in a folder, and their records in order."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


@contextmanager
def untouchable(root: str, folders: str) -> Iterator[None]:
    """Fail if the block reads or writes Parquet files in folders matching the `folders` glob."""

    def snapshot_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes() for path in Path(root).glob(f"{folders}/*.parquet")
        }

    originals = snapshot_files()
    assert originals
    for path, content in originals.items():
        # Corrupt the file but preserve its size, which a DataFrame's file listing caches.
        path.write_bytes(b"?" * len(content))
    corrupted = snapshot_files()
    yield
    assert snapshot_files() == corrupted
    for path, content in originals.items():
        path.write_bytes(content)
