"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from random import Random

import pytest

from farelake.llm import decontamination
from farelake.llm.decontamination import ContaminationRule
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table

BENCHMARK_ITEM = "Alpha beta, gamma: delta 5 zeta eta theta iota kappa lambda mu nu"


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = [
            item_words[n : n + ngram_size]
            for n in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(doc_words)):
            if ngram_size and doc_words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_words
    )
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("shard_chars", [600, 10**6])
def test_contamination_matches_brute_force_with_single_or_multiple_shards(
    spark, shard_chars
):
    rng = Random(6)
    passages = [
        generate_text(rng, num_words) for num_words in (1, 3, 12, 13, 14, 40, 60)
    ]
    items = [
        *enumerate(passages, 6),
        (100, passages[5]),
        (7, passages[1]),
        (None, BENCHMARK_ITEM),
    ]
    items += [(1, None), (2, "?!"), (3, "ünïcödé"), (4, "ΣΊΣΥΦΟΣ")]
    snippets = [*passages, passages[5][:150].upper(), passages[6][100:], BENCHMARK_ITEM]
    texts = [
        f"{generate_text(rng, n % 7 * 50)} {rng.choice(snippets)}" for n in range(60)
    ]
    texts += [
        BENCHMARK_ITEM + " q" * 247,
        BENCHMARK_ITEM + " q" * 248,
        BENCHMARK_ITEM[:30],
        BENCHMARK_ITEM[30:],
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, BENCHMARK_ITEM)]

    docs_df = documents(spark, rows)
    rule = ContaminationRule(shard_chars=shard_chars)
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark, items), rule
    )
    assert sorted_rows(result_df.drop("spans")) == sorted_rows(
        (n, *reference_contamination(text, items)) for n, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, BENCHMARK_ITEM)])
    padding = "q " * 300
    docs_df = documents(
        spark,
        [
            (1, f"See: {BENCHMARK_ITEM}. End"),
            (2, f"{BENCHMARK_ITEM} {padding}"),
            (3, None),
        ],
    )
    spans_removed_df = decontamination.cut_contaminated_spans(docs_df, benchmark_df)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert spans_removed_df.columns == filtered_df.columns == docs_df.columns
    assert sorted_rows(spans_removed_df.select("doc_id", "text")) == [
        (1, "See: End"),
        (2, padding),
        (3, None),
    ]
    assert sorted_rows(filtered_df) == sorted_rows(docs_df.filter("doc_id > 1"))


def test_empty_benchmark_yields_no_matches(spark):
    result_df = decontamination.find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert sorted_rows(result_df) == [(1, 13, 0, (), (), False)]
