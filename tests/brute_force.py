"""Row-by-row reference implementations of the parsing and loading rules in plain Python."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime, timedelta
from html.parser import HTMLParser

from tests.rows import read_table


def price(label: str | None) -> int | None:
    amount = (label or "").replace("US dollars", "").strip()
    match = re.fullmatch(r"([0-9]{1,15})(\.[0-9]+)?", amount)
    return int(match[1]) if match else None


def parse_date(text: str | None) -> date | None:
    formats_by_pattern = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d{4}-\d\d?-\d\d? \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
    }
    text = (text or "").strip()
    for pattern, date_format in formats_by_pattern.items():
        if re.fullmatch(pattern, text, re.ASCII):
            with suppress(ValueError):
                return datetime.strptime(text, date_format).date()
    return None


def business_url(url: str) -> str:
    address, hash_mark, fragment = url.partition("#")
    base_url, question_mark, query = address.partition("?")
    params = [
        p.replace("SAF", "SAN") if p.startswith("tfs=") else p for p in query.split("&")
    ]
    return base_url + question_mark + "&".join(params) + hash_mark + fragment


class ReferencePageParser(HTMLParser):
    """Extract a page's price labels and date strings with the standard library's HTML parser."""

    def __init__(self, body: str | None):
        super().__init__()
        self.labels: list[str | None] = []
        self.dates: list[str | None] = []
        self.feed(body or "")

    def handle_starttag(self, tag, attrs):
        attr_values = {name: value or "" for name, value in reversed(attrs)}
        classes = attr_values.get("class", "").split()
        if "price" in classes:
            self.labels.append(attr_values.get("aria-label"))
        if "date" in classes:
            self.dates.append(attr_values.get("data-value"))

    def fields(self) -> tuple:
        return (*self.labels, None)[0], *(*self.dates, None, None)[:2]

    def cheapest(self) -> tuple:
        offers = [
            (price(label), position)
            for position, label in enumerate(self.labels, start=1)
        ]
        valid_offers = [offer for offer in offers if offer[0] is not None]
        return len(offers), len(valid_offers), *min(valid_offers, default=(None, None))


def get_latest_pages(data_dir: str) -> dict[tuple[int, int], dict]:
    files = sorted(
        read_table(data_dir, "saved_files"), key=lambda f: (f["saved_at"], f["file_id"])
    )
    pages_by_key = {
        (f["search_id"], f["step"]): f for f in files if f["kind"] == "page"
    }
    return {key: page for key, page in pages_by_key.items() if None not in key}


def extract_page_prices(data_dir: str) -> list[tuple]:
    """Return (search_id, step, departure, return, imputed, fare) for each page yielding a price."""
    pages = defaultdict(dict)
    for (search_id, step), saved_file in get_latest_pages(data_dir).items():
        pages[search_id][step] = ReferencePageParser(saved_file["body"])
    prices = []
    for search in read_table(data_dir, "searches"):
        run_date = search["run_started_at"].date()
        departure = run_date + timedelta(days=1)
        last_parsed_departure = None
        for step, page in sorted(pages[search["search_id"]].items()):
            parsed_departure, parsed_return = map(parse_date, page.fields()[1:])
            is_imputed = (
                not (parsed_departure and parsed_return)
                or parsed_departure == last_parsed_departure
            )
            last_parsed_departure = (
                parsed_departure
                if parsed_departure and parsed_return
                else last_parsed_departure
            )
            departure = (
                departure - timedelta(days=1) if is_imputed else parsed_departure
            )
            if departure >= run_date:
                dates = (departure, departure if is_imputed else parsed_return)
                prices.append(
                    (
                        search["search_id"],
                        step,
                        *dates,
                        is_imputed,
                        page.cheapest()[2] or 0,
                    )
                )
    return prices
