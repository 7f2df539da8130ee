"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from farelake.llm import chosen_path, near_duplicates
from farelake.llm.components import find_component_roots
from farelake.llm.near_duplicates import JoinSettings
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


def brute_force_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = (text or "").lower().encode().split()
        return {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    neighbors = {doc_id: [] for doc_id in texts}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    cluster_ids = {}
    for root in sorted(texts):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbors[node]
    return sorted_rows(
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in texts
    )


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> str:
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


def test_jaccard_join_matches_brute_force_with_split_buckets_and_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_TASK_SETS", 50)
    monkeypatch.setattr(near_duplicates, "_CELL_SETS", 16)
    monkeypatch.setattr(near_duplicates, "_MATRIX_COLUMNS", 64)
    rng = Random(3)
    hot_doc = words(rng, 120)
    chain = words(rng, 400)
    passage = words(rng, 40)
    texts = [apply_random_edits(rng, hot_doc, rng.randrange(3)) for _ in range(120)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [" ".join(passage + words(rng, 15)) for _ in range(60)]
    for _ in range(25):
        # Texts of 50, 40 and 39 shingles: similarity exactly at the threshold, and just below it.
        tokens = words(rng, 54)
        texts += [
            " ".join(tokens),
            " ".join(tokens[:44]),
            "\n".join(tokens[11:]).upper(),
        ]
    texts += 2 * [*EDGE_CASE_TEXTS, " ".join(words(rng, 20_000))]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    rows = [*corpus.items(), *list(corpus.items())[:5], (None, texts[0])]
    result = near_duplicates.jaccard_join(
        documents(spark, rows), JoinSettings(bucket_size=8)
    )
    assert sorted_rows(result) == brute_force_near_duplicates(corpus)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = " ".join(words(Random(4), 80))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    input_df = documents(spark, [*rows, (9, "one text"), (9, "and another")])
    deduped_df = near_duplicates.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert sorted_rows(deduped_df.select("doc_id")) == [(2,), (7,), (8,), (9,), (None,)]


def test_required_runs_increase_with_depth_and_target_recall():
    bound = chosen_path.RecallBound(0.8, 0.999)
    shallow_runs = bound.runs_needed(1)
    assert (
        chosen_path.RecallBound(0.8, 0.9).runs_needed(1)
        < shallow_runs
        < bound.runs_needed(10)
    )
    bound.record(shallow_runs, depth=10)
    extra_runs = bound.runs_needed(10)
    bound.record(extra_runs, depth=10)
    assert extra_runs and not bound.runs_needed(10)


def test_shuffled_path_graph_forms_one_connected_component(spark):
    nodes = Random(5).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted_rows(roots_df) == [(node, 0) for node in range(1, 40)]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError):
        JoinSettings(recall=1)
