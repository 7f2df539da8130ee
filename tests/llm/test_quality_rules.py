"""Tests for unsupervised quality rules, using reference counts and synthetic outliers."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from farelake.llm import quality_rules, robust_scatter
from tests.comparing import sorted_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_quality_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    failed = len(words) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_and_only_fixed_rules_apply_below_min_peers(spark):
    rng = Random(14)
    parts = ["a ", "a ", "b\n", "#é🙂\t", "\r\n", " \n", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    # Boundary cases: exactly 20% of the words are in repeated 5-grams, then just over 20%.
    texts += [f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (40, 39)]
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS, "ha " * 30_000])
    ]
    rows += [rows[0], (None, generate_text(rng, 10), "aa", "s")]

    quality_df = quality_rules.evaluate_quality(
        table(spark, rows, SCHEMA), min_peers=1000
    )
    expected = [
        (
            row[0],
            *reference_quality_metrics(row[1]),
            not reference_quality_metrics(row[1])[-1],
            None,
        )
        for row in rows
    ]
    assert sorted_rows(quality_df) == sorted_rows(expected)
    assert "Python" not in get_physical_plan(quality_df)


def test_detects_outliers_per_peer_group_with_20_percent_contamination(spark):
    rng = Random(15)

    def make_text(as_table: bool) -> str:
        return generate_text(rng, rng.randint(60, 300)).replace(
            " ", " | " if as_table else " "
        )

    cases = [("news", n < 20, n >= 20) for n in range(100)]
    cases += [("tables", n >= 3, n >= 3) for n in range(60)]
    rows = [
        (n, make_text(as_table), "aa", source)
        for n, (source, as_table, _) in enumerate(cases)
    ]
    # These sources are too small to form peer groups, so they are grouped by language instead.
    rows += [(200 + n, make_text(n < 5), None, f"blog{n}") for n in range(60)]
    actual = sorted_rows(
        quality_rules.evaluate_quality(table(spark, rows, SCHEMA)).select(
            "doc_id", "kept"
        )
    )
    assert [row[1] for row in actual] == [case[2] for case in cases] + [
        n >= 5 for n in range(60)
    ]


def test_robust_fit_ignores_multivariate_outlier_cluster(spark):
    rng = np.random.default_rng(16)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    points = rng.multivariate_normal([3, -1], covariance, 4000)
    points[:700] = rng.normal([4.2, -2.2], 0.1, (700, 2))
    rows = [("all", n, point) for n, point in enumerate(points.tolist())]
    input_df = spark.createDataFrame(
        rows, "group string, spread_by long, x array<double>"
    )
    (fit,) = robust_scatter.fit(input_df.coalesce(2), [0.001, 0.001]).collect()
    assert fit.centre == pytest.approx([3, -1], abs=0.06)
    estimated_covariance = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
    assert estimated_covariance == pytest.approx(covariance, abs=0.12)
    assert fit.log_det == pytest.approx(np.linalg.slogdet(estimated_covariance)[1])


def test_chi_squared_quantile_and_cdf_match_published_values():
    assert robust_scatter.chi_squared_quantile(0.975, 6) == 14.45
    assert robust_scatter.chi_squared_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)
