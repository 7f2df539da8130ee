"""Tests for secret detection and strength estimation. All keys and passwords are synthetic."""

import re
from collections import Counter
from itertools import chain, product
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import length

from farelake.llm import guess_cost, secret_scan
from farelake.llm.guess_cost import min_cost_segmentation
from farelake.operators import skew
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

PASSWORD_RANKS = {
    "password": 1,
    "dragon": 8,
    "required": 300,
    "horse": 900,
    "battery": 2000,
}


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("horsebattery", ["word", "word"]),
        ("Dragon24.12.1987", ["word", "date"]),
        ("xq7xq7xq7xq7", ["repeat"]),
        ("zxcvbnm,./1999", ["walk", "date"]),
        ("k2#Vp8dragon", ["brute force", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    _, segments = min_cost_segmentation(value, PASSWORD_RANKS)
    assert [segment.kind for segment in segments] == kinds
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_cost_is_minimum_over_all_segmentations():
    rng = Random(8)
    for _ in range(40):
        value = "".join(
            rng.choices(["horse", "2001", "asdf", "aa", "9", "Q", "İ"], k=3)
        )
        match_iters = guess_cost._match_dictionary_words(
            value, PASSWORD_RANKS
        ), guess_cost._match_repeats(value, PASSWORD_RANKS)
        matches = list(
            chain(
                *match_iters,
                guess_cost._match_dates(value),
                guess_cost._match_keyboard_walks(value),
            )
        )

        def min_cost_from(start: int) -> float:
            candidates = [
                (match.end, match.cost) for match in matches if match.start == start
            ]
            candidates += [
                (end, end - start) for end in range(start + 1, len(value) + 1)
            ]
            return min(
                (cost + log10(5) + min_cost_from(end) for end, cost in candidates),
                default=-log10(5),
            )

        assert min_cost_segmentation(value, PASSWORD_RANKS)[0] == pytest.approx(
            min_cost_from(0)
        )


def reference_find_secrets(text: str) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        matches = re.finditer(pattern, text)
        spans += [
            (kind, *match.span()) for match in matches if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_fixed_patterns_match_reference_regex_search(spark):
    rng = Random(9)
    parts = [
        "token=",
        "API_key'  : \"",
        "ſecret=",
        "AKIA",
        "A1B2C3",
        "0f" * 8,
        "a",
        " ",
        "🙂",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=" + "k9" * 5000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "f" * 32)]
    result = secret_scan.find_secrets(documents(spark, rows), PASSWORD_RANKS).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.cost is None])
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_find_secrets(text or "")) for doc_id, text in rows
    )


def test_classifies_secrets_as_weak_or_strong_and_ignores_prose(spark):
    cases = {
        "db_pwd = dragon1987": [("weak", "dragon1987")],
        'passphrase: "k2#Vp8 zQ!7m_Lw"': [("strong", "k2#Vp8 zQ!7m_Lw")],
        "🙂 ftp://user:Horse12@example.org/": [("weak", "Horse12")],
        "My password is Dragon2001.": [("weak", "Dragon2001")],
        "the password was asdfghjk": [("weak", "asdfghjk")],
        "A password is required. The secret is perseverance. The token is battery-horse.": [],
        "pwd=${DB_PASSWORD} password: <yours> secret=******": [],
    }
    result = sorted_rows(
        secret_scan.find_secrets(documents(spark, enumerate(cases)), PASSWORD_RANKS)
    )
    for (_, spans), (text, expected) in zip(result, cases.items()):
        assert [(kind, text[start:end]) for kind, start, end, _ in spans] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f'é token = "{"ab12" * 9}" and pwd=qwerty, done',
        "plain words, plain",
        None,
    ]
    input_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", length("text").cast("long")
    )
    word_ranks_df = secret_scan.build_word_ranks(input_df)
    redacted_df = secret_scan.redact(input_df, word_ranks_df)
    ranks = dict(word_ranks_df.collect())
    assert (
        ranks["plain"] == ranks["password"] == 1
        and redacted_df.dtypes == input_df.dtypes
    )
    assert sorted_rows(redacted_df.select("doc_id", "text", "n_chars")) == [
        (0, 'é [REDACTED]" and pwd=[REDACTED], done', 38),
        (1, texts[1], 18),
        (2, None, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_dictionary_includes_rarest_words(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    # The passwords and the 32,768 more frequent words are synthetic.
    passwords = [
        "quillomarandu",
        "Qu1llom@randu1987",
        "größenwähnlich",
        "trustno1",
        "k2#Vp8zQ!7m_Lw",
    ]
    frequent_words = " ".join(map("".join, product("bcdfghjk", repeat=5)))
    texts = [
        *(f"pwd={password}" for password in passwords),
        frequent_words,
        frequent_words,
        None,
    ]
    counts = Counter(re.findall("[a-zäöß]{3,}", " ".join(texts[:-1]).lower()))
    ranks = {
        word: n
        for n, word in enumerate(sorted(counts, key=lambda w: (-counts[w], w)), 1)
    }
    ranks |= {word: n for n, word in enumerate(guess_cost.COMMON_PASSWORDS, 1)}

    input_df = documents(spark, enumerate(texts))
    word_ranks_df = secret_scan.build_word_ranks(input_df)
    result = sorted_rows(secret_scan.find_secrets(input_df, word_ranks_df))
    kinds, _, _, costs = zip(*(span for _, spans in result for span in spans))
    assert kinds[0] == kinds[2] == "weak" and kinds[-1] == "strong"
    assert costs == pytest.approx(
        [min_cost_segmentation(password, ranks)[0] for password in passwords], abs=1e-3
    )
    redacted_df = secret_scan.redact(input_df, word_ranks_df)
    expected = [*len(passwords) * ["pwd=[REDACTED]"], *texts[len(passwords) :]]
    assert redacted_df.dtypes == input_df.dtypes
    assert sorted_rows(redacted_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )
