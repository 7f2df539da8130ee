"""Synthetic low-cardinality tables that cover ties, duplicates, nulls and boundary values.

The labels, dates, pages and CSV lines are deliberately corrupted for the tests.
"""

from datetime import timedelta
from random import Random

from farelake.schemas import FARES
from tests import rows
from tests.rows import RUN_START, day

AIRPORT_CODES = (
    ["AAA"] * 6 + ["BBB"] * 6 + ["CCC"] * 3 + ["aaa", "AAA ", "AAA,BBB", "*~é", None]
)
PRICE_LABELS = [
    "80 US dollars",
    "120 US dollars",
    "120.99\u00a0US dollars",
    "300",
    "0 US dollars",
] * 3
PRICE_LABELS += [
    "1,234 US dollars",
    "",
    None,
    "12d",
    "9" * 15,
    "9" * 16,
    "5. US dollars",
    "-4",
    "７",
]
PRICES = [75, 75, 80, 100, 100, 101, 120, 300, 0, None, -1, 50, 51, 17999, 18000]


def _random_date_text(rng: Random, day_offset: int) -> str | None:
    d = day(day_offset)
    valid = [
        str(d),
        f"{d.year}-{d.month}-{d.day}",
        f"{d:%d-%m-%Y}",
        f"\u00a0{d} 23:59:59\t",
    ]
    invalid = [None, "", "2024-02-30", f"{d} 24:00:00", f"{d:%d/%m/%Y}", "1900-01-01"]
    return rng.choice(valid * 6 + invalid)


def _generate_fares(rng: Random) -> list[dict]:
    pick = rng.choice
    fares = [
        rows.fare(
            0,
            pick([*range(0, 40, 2), 100, 160, 200, 260, 300, -300, None]),
            pick(PRICES),
            airline_id=pick([148, 148, 150, 150, 151, 999, None]),
            dept_arpt_id=pick([1, 1, 1, 2, 2, 9, 77, None]),
            arrv_arpt_id=pick([1, 2, 2, 2, 3, None]),
            cabin_id=pick([1, 1, 1, 2, 2, 5, None]),
            sample_datetime=pick(
                [day(-100), day(-31), day(-30), day(0), day(1), day(30), None]
            ),
            arrv_datetime=pick([day(20), None]),
            search_by_cabin_class=pick(["Economy", "economy", None]),
            currency_id=pick([6, None]),
            zone_id=pick([1] * 12 + [2, 3, 4, 50, None]),
        )
        for _ in range(1400)
    ]
    fares += rng.sample(fares, 100)
    # Add zones last priced 90 and 91 days before the report date, and one that was never priced.
    for zone_id, sample_day, price in [
        (5, -76, 100),
        (6, -77, 100),
        (6, 0, 0),
        (7, 0, None),
    ]:
        for departure_day in (13, 14, 14):
            fares += [
                rows.fare(
                    0,
                    departure_day,
                    price,
                    zone_id=zone_id,
                    sample_datetime=day(sample_day),
                )
            ]
    fares = rows.assign_ids(rng.sample(fares, len(fares)))
    return rng.sample(fares, len(fares))


def _generate_searches(rng: Random) -> list[dict]:
    pick = rng.choice
    urls = [
        "https://example.com/?tfs=aSAFb&q=SAF",
        "x#?tfs=SAF",
        "?a=1,2&tfs=SAFSAF#SAF",
        None,
    ]
    return [
        rows.search(
            search_id,
            run_id=(run_id := pick(range(1, 7))),
            run_started_at=RUN_START
            + timedelta(hours=pick([0, 0, 24]), microseconds=run_id % 2),
            airline_id=pick([148] * 5 + [150] * 5 + [151, 152, 999]),
            url=pick(urls),
            depart=pick(AIRPORT_CODES),
            arrive=pick(AIRPORT_CODES),
            cabin=pick(["Economy"] * 7 + ["Business"] * 4 + ["business", None]),
            outbound_date=pick([day(20), day(20), day(400), day(0), day(-3), None]),
            return_date=pick([day(27), None]),
        )
        for search_id in range(1, 61)
    ]


def _generate_readings(rng: Random) -> list[dict]:
    pick, readings = rng.choice, []
    for search_id in range(8, 64):
        departure_day = pick([8, 20, 35])
        captured_at = RUN_START + timedelta(minutes=pick([-5, 0, 120, 1440]))
        for step in sorted(rng.sample(range(1, 40), pick([1, 5, 25, 25]))):
            departure_day -= pick([1, 1, 1, 1, 0, 0, -2])
            readings.append(
                rows.reading(
                    search_id,
                    step,
                    None,
                    captured_at=captured_at,
                    received_at=captured_at
                    + timedelta(minutes=pick([0, 1, 60, 61, 9000])),
                    nav_ok=rng.random() > 0.25,
                    depart_text=_random_date_text(rng, departure_day),
                    return_text=_random_date_text(rng, departure_day + 7),
                    initial_label=pick(PRICE_LABELS),
                    updated_label=pick(PRICE_LABELS),
                )
            )
            captured_at += timedelta(
                minutes=pick([0, 1, 10, 10, 25]), microseconds=pick([0, 0, 0, 1])
            )
    readings += rng.sample(readings, 80)
    return rng.sample(readings, len(readings))


def _random_page_body(rng: Random) -> str | None:
    date_indices = range(rng.choice([1, 2, 2]))
    dates = (_random_date_text(rng, rng.randint(-2, 12)) or "" for _ in date_indices)
    body = "".join(f"<div class='date' data-value='{text}'>" for text in dates)
    for label in rng.sample(PRICE_LABELS, 3):
        body += f'<b aria-label="{label}" class="a price">'
    return rng.choice([body] * 8 + [body[:-9], "", None])


def _random_export_line(rng: Random) -> str:
    pick = rng.choice
    values = {
        "id": "5",
        "airline_id": pick(["148", "150", "", "x"]),
        "dept_arpt_id": pick(["1", "1", '"2"', ""]),
        "arrv_arpt_id": pick(["2", "2", "-3", "9" * 20]),
        "search_by_cabin_class": pick(["Economy", "Business", " Economy", '""']),
        "dept_datetime": (_random_date_text(rng, rng.randint(0, 12)) or "").strip(),
        "fare": pick(["100", "200", "1.5", "+7", ""]),
        "airline_name": pick(["Blue", '"Rouge, ""Aérea"""']),
        "cabin_id": pick(["1", "2", ""]),
    }
    fields = [values.get(name, "") for name in FARES.names] + ["surplus"]
    return ",".join(fields[: pick([43, 43, 46, 46, 46, 42, 47, 0])])


def _generate_saved_files(rng: Random) -> list[dict]:
    pick = rng.choice

    def build_csv_body(lines: list[str], header: str = "a,b") -> str:
        line_ending = pick(["\n", "\r\n"])
        return line_ending.join(["\ufeff" + header, *lines]) + pick(["", line_ending])

    def generate_ragged_lines(num_fields: int) -> list[str]:
        fields = ["AAA", "AAA", "BBB", '"BBB"', '"A,""B"""', " CCC", "", '""']
        field_counts = [num_fields] * 4 + [0, num_fields - 1, num_fields + 1]
        return [",".join(rng.choices(fields, k=pick(field_counts))) for _ in range(15)]

    bodies = [("page", _random_page_body(rng)) for _ in range(150)]
    headers = [
        "a,b",
        "url,depart,arrive,cabin",
        '"cabin",arrive,url,,depart',
        "url,url,depart",
    ]
    bodies += [
        ("search_list", build_csv_body(generate_ragged_lines(4), header))
        for header in headers
    ]
    bodies += [
        ("failed_routes", build_csv_body(generate_ragged_lines(2))) for _ in range(4)
    ]
    bodies += [
        ("export", build_csv_body([_random_export_line(rng) for _ in range(40)]))
        for _ in range(4)
    ]
    bodies += [
        (kind, body)
        for kind in ("search_list", "export")
        for body in (None, "", "header")
    ]
    return [
        rows.saved_file(
            file_id,
            kind,
            body,
            file_name=f"{kind}_{file_id % 3}",
            saved_at=RUN_START + timedelta(hours=pick([-1, 2, 3, 3, 3, 24])),
            search_id=pick([*range(1, 16), 99, None]),
            step=pick([*range(1, 8), None]),
        )
        for file_id, (kind, body) in enumerate(bodies)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from the given seed."""
    rng = Random(seed)
    pick = rng.choice
    airline_names = {
        151: "",
        152: None,
        153: "Blue",
        154: "e",
        155: "%.",
        156: "Blue Express",
    }
    airline_options = [
        "All",
        "Blue Express",
        "Blue",
        "BLUE",
        "100%. Blue",
        "😀Blue",
        "",
        None,
    ]
    routes = [
        rows.zone_route(
            pick([*range(1, 13), None]),
            pick(AIRPORT_CODES),
            pick(AIRPORT_CODES),
            airline_id=pick([148, 148, 148, 150, 999, None]),
            max_stops=pick([0, 0, 0, 0, 1, None]),
        )
        for _ in range(60)
    ]
    return rows.LOOKUPS | {
        "airline": rows.LOOKUPS["airline"]
        + [{"id": k, "name": v} for k, v in airline_names.items()],
        "airport": rows.LOOKUPS["airport"]
        + [{"id": 0, "code": "aaa"}, {"id": 8, "code": None}],
        "zones": [
            {"id": n, "zone_category_id": pick([1, 1, 2, 2, 3, None])}
            for n in range(12)
        ],
        "zone_airport": routes + routes[:6],
        "zone_cabin": [
            {
                "zone_id": pick([*range(13), None]),
                "cabin_id": pick([1, 1, 2]),
                "is_valid": is_valid,
            }
            for is_valid in [1, 1, 1, 0, None] * 8
        ],
        "route_pages": [
            {
                "page_id": page_id,
                "origin": pick(AIRPORT_CODES),
                "destination": pick(AIRPORT_CODES),
                "opened_at": RUN_START - timedelta(days=pick([1, 2])),
                "airline_options": pick(
                    [None, [], *[rng.sample(airline_options, 4)] * 6]
                ),
                "url": pick(
                    [None, "?q=SAF&tfs=SAFxSAF#tfs=SAF", "plain", '?tfs=SAF,"x"']
                ),
            }
            for page_id in range(40)
        ],
        "flight_availability": _generate_fares(rng),
        "searches": _generate_searches(rng),
        "readings": _generate_readings(rng),
        "saved_files": _generate_saved_files(rng),
    }
