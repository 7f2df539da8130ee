"""Tests for column expressions against fixed cases and Python reference implementations.

All labels, dates, URLs and CSV lines are synthetic, and many are intentionally malformed.
"""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import quote_plus

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from farelake.functions.csv_text import split_fields, cast_field
from farelake.functions.dates import month_label, read_date, run_stamp
from farelake.functions.prices import read_price, rounded_mean, settled_fare
from farelake.functions.step_sets import collect_steps, has_step, possible_steps, set_no
from farelake.functions.urls import business_url, form_encode
from farelake.schemas import INT
from tests import brute_force

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def batches(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=60)


def concatenated_text(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=7).map("".join)


def evaluate_column_function(spark, function, *columns: list) -> list:
    df = spark.createDataFrame(
        pa.table({f"c{n}": values for n, values in enumerate(columns)})
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def assert_outputs(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_price_labels(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "412 US dollars": 412,
        "199.99 US dollars": 199,
        "\t007\u00a0US dollars\u202f\n": 7,
        "1US dollars2US dollars": 12,
        "9" * 15 + "." + "9" * 50: 10**15 - 1,
    }
    invalid = [
        None,
        "",
        "1,234",
        "12d",
        "1e3",
        "-5",
        "5.",
        ".5",
        "5 us dollars",
        "９",
        "9" * 16,
    ]
    assert_outputs(spark, read_price, valid | dict.fromkeys(invalid))


@few_examples
@given(
    batches(
        concatenated_text(
            "12", "0", ".", ",", " ", "\u00a0", "\n", "US dollars", "US", "99999999"
        )
    )
)
def test_price_parsing_matches_python(spark, labels):
    assert evaluate_column_function(spark, read_price, labels) == list(
        map(brute_force.price, labels)
    )


def test_settled_fare_tolerates_null_updated_price_but_not_null_initial_price(spark):
    initial = [412, 199, 412, None, None]
    updated = [398, 250, None, 398, None]
    assert evaluate_column_function(spark, settled_fare, initial, updated) == [
        398,
        199,
        412,
        0,
        0,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_supported_date_formats(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [
        "2024-03-09",
        "2024-3-9",
        "9-3-2024",
        "09-03-2024",
        "\u00a02024-3-09 23:59:59\n",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-03",
        "2023-02-29",
        "2024-13-01",
        "24-03-09",
        "Mar 9",
    ]
    invalid += [
        "2024/03/09",
        "2024-03-09 24:00:00",
        "2024-03-09 1:00:00",
        "2024-03-09T00:00:00",
    ]
    invalid += [
        "9-3-2024 00:00:00",
        "0000-01-01",
        "2024-03-09\nx",
        "+2024-03-09",
        "12024-03-09",
    ]
    invalid += [
        "2024-3-9 x",
        "2024-3-9T1",
        "+2024-3-09",
        "02024-3-09",
        "2024-3-9\x00\x00",
    ]
    cases = dict.fromkeys(valid, date(2024, 3, 9)) | dict.fromkeys(invalid)
    assert_outputs(spark, read_date, cases | {"1900-01-01": date(1900, 1, 1)})


date_parts = st.sampled_from(
    ["2024", "2023", "0", "2", "02", "12", "13", "29", "31", "002", ""]
)
date_suffixes = st.sampled_from(
    ["", "", " ", "\u2003", " 00:00:00", " 10:60:00", "  10:00:00", "Z"]
)


@few_examples
@given(
    batches(
        st.builds(
            "{}-{}-{}{}".format, date_parts, date_parts, date_parts, date_suffixes
        )
    )
)
def test_date_parsing_matches_python(spark, texts):
    assert evaluate_column_function(spark, read_date, texts) == list(
        map(brute_force.parse_date, texts)
    )


def test_timestamp_formatting_ignores_session_time_zone_during_dst_transition(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    cases = {
        "2024-03-10 02:30:05.25": "20240310_023005",
        "2024-01-01": "20240101_000000",
    }
    assert_outputs(spark, lambda text: run_stamp(text.cast("timestamp_ntz")), cases)
    assert_outputs(
        spark, month_label, {datetime(2024, 3, 1).date(): "2024-03", None: "unknown"}
    )


def test_rounded_mean_avoids_double_rounding_and_overflow(spark):
    totals = [801, 9951 * 100 + 50 * 101, 17999 * 10**14 + 5 * 10**11, 0]
    counts = [8, 10001, 10**14, 0]
    assert evaluate_column_function(spark, rounded_mean, totals, counts) == [
        100.13,
        100.0,
        17999.01,
        None,
    ]


@few_examples
@given(batches(st.tuples(st.integers(0, 10**9), st.integers(1, 400))))
def test_rounded_mean_matches_decimal_arithmetic(spark, pairs):
    cent = Decimal("0.01")
    expected = [float((Decimal(t) / n).quantize(cent, ROUND_HALF_UP)) for t, n in pairs]
    assert evaluate_column_function(spark, rounded_mean, *zip(*pairs)) == expected


@few_examples
@given(
    batches(
        st.text(max_size=6) | concatenated_text("*", "~", "%7E", " ", "+", "é", "_.-")
    )
)
def test_form_encoding_matches_python(spark, texts):
    assert evaluate_column_function(spark, form_encode, texts) == list(
        map(quote_plus, texts)
    )


@few_examples
@given(
    batches(
        concatenated_text(
            "?", "&", "#", "?tfs=", "&tfs=", "tfs=", "SAF", "SAF", "saf", "x", "\n"
        )
    )
)
def test_business_url_rewrites_only_tfs_token_and_is_idempotent(spark, urls):
    expected = list(map(brute_force.business_url, urls))
    assert evaluate_column_function(spark, business_url, urls) == expected
    assert evaluate_column_function(spark, business_url, expected) == expected


@few_examples
@given(
    batches(
        st.lists(
            concatenated_text("a", ",", '"', " ", "\\", "é"), min_size=1, max_size=3
        )
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate_column_function(spark, split_fields, buffer.getvalue().splitlines())
        == records
    )


def test_split_fields_handles_unbalanced_quotes_and_very_long_fields(spark):
    long_field = '"' + 'x""' * 100_000 + '"'
    assert_outputs(
        spark, split_fields, {'a"b,"c': ['a"b', '"c'], long_field: ['x"' * 100_000]}
    )


def test_cast_field_accepts_only_plain_integers_in_range(spark):
    valid = {"-2147483648": -(2**31), "007": 7}
    invalid = dict.fromkeys(["2147483648", "+1", "1.0", "1e2", "", "-"])
    assert_outputs(spark, lambda text: cast_field(text, INT), valid | invalid)


def test_step_sets_deduplicate_steps_at_boundary_values(spark):
    steps = [-(2**31), -65, -64, -1, 0, 1, 62, 63, 64, 350, 2**31 - 1]
    step_col = col("step")
    steps_df = spark.createDataFrame([(n,) for n in steps * 2], "step int")
    sets_df = steps_df.groupBy(set_no(step_col).alias("number")).agg(
        collect_steps(step_col).alias("steps")
    )
    candidates_df = sets_df.withColumn("step", explode(possible_steps(col("number"))))
    matched_rows = candidates_df.filter(has_step(col("steps"), step_col)).collect()
    assert sorted(row["step"] for row in matched_rows) == steps
