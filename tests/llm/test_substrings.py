"""Tests for substring deduplication against a brute-force index of every n-gram."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import repeat_leads, substrings
from farelake.llm.suffix_automaton import Matcher, build_automaton
from farelake.operators import skew
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words

TEXTS = st.text("ab", max_size=14)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 3), TEXTS), max_size=4),
    st.integers(-2, 4),
    TEXTS,
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, doc_id, text
):
    def longest_match_length(end: int) -> int:
        earlier = [passage for source_id, passage in passages if source_id < doc_id]
        return max(
            end - n
            for n in range(end + 1)
            if any(text[n:end] in e for e in ["", *earlier])
        )

    matcher = Matcher(
        **build_automaton(
            (source_id, " ".join(passage).encode()) for source_id, passage in passages
        )
    )
    actual = matcher.matching_statistics(doc_id, " ".join(text).encode())
    assert list(actual) == [
        longest_match_length(end) for end in range(1, len(text) + 1)
    ]


def reference_substring_dedup(rows: list[tuple]) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, tokens in sorted(tokenized, key=lambda row: (row[0] is None, row[0])):
        removed_indices = set()
        for start in range(len(tokens) - 12 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(tuple(tokens[start : start + 13]), doc_id)
                < doc_id
            ):
                removed_indices.update(range(start, start + 13))
        remaining_tokens = [
            token for index, token in enumerate(tokens) if index not in removed_indices
        ]
        results.append((doc_id, len(tokens), len(removed_indices), remaining_tokens))
    return sorted_rows(results)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_removed_words_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(repeat_leads, "BLOCK_WORDS", 32)
    monkeypatch.setattr(substrings, "_BUNDLE_BYTES", 4000)
    rng = Random(7)
    source = words(rng, 3000)
    hot_passage = words(rng, 30)
    texts = [" ".join(source), *2 * EDGE_CASE_TEXTS, "ha " * 50, "ha " * 13]
    texts.append(" ".join(2 * words(rng, 20)))
    for _ in range(90):
        start, length = rng.randrange(2900), rng.choice([12, 13, 14, 70])
        low_entropy_words = words(rng, 60, ["a", "b"])
        parts = [
            words(rng, 9),
            source[start : start + length],
            hot_passage,
            low_entropy_words,
        ]
        texts.append(rng.choice(" \n\t").join(sum(rng.sample(parts, 3), [])))
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [rows[30], (rows[0][0], "short text with a taken id"), (None, texts[0])]

    result = substrings.remove_repeats(
        documents(spark, rows), shard_passages=16
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in result
    ]
    assert sorted_rows(actual) == reference_substring_dedup(rows)
    assert all(
        sum(end - start for start, end in row.spans) == row.n_removed for row in result
    )
    assert sum(row.text is None for row in result) == 2


def test_removes_all_occurrences_when_source_is_in_another_partition(spark, output):
    rng = Random(11)
    passage = words(rng, 60)
    repeat_unit = words(rng, 5)
    earlier_docs = [(1, passage), (2, 4 * repeat_unit), (3, 13 * ["ha"])]
    later_docs = [
        (4, passage + words(rng, 40) + passage + words(rng, 900) + passage),
        (4, words(rng, 200) + passage),
        (5, 300 * repeat_unit),
        (6, 1500 * ["ha"]),
        (7, 2 * passage),
        (8, 3 * words(rng, 20)),
    ]
    partitions = [
        [(doc_id, " ".join(tokens)) for doc_id, tokens in docs]
        for docs in (earlier_docs, later_docs)
    ]
    for partition in partitions:
        documents(spark, partition).coalesce(1).write.parquet(output, mode="append")
    input_df = spark.read.parquet(output)
    assert input_df.rdd.getNumPartitions() == 2

    result = substrings.remove_repeats(input_df).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.text.encode().split()) for r in result
    ]
    assert sorted_rows(actual) == reference_substring_dedup(
        partitions[0] + partitions[1]
    )
