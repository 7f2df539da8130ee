"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farelake.llm import queries_sql
from farelake.llm.__main__ import JOBS, main
from farelake.llm.inputs import read_table
from tests.comparing import SPARK_TYPES, assert_same_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

TABLES = ["documents", "labels", "benchmark", "pages"]


def write_tables(output_dir, schema_dir: str, **rows_by_table: list[dict]) -> str:
    for name in TABLES:
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), pq.read_schema(f"{schema_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", ["benchmark_contamination", "repeated_passages"])
def test_job_matches_reference_sql(spark, small_dir, name):
    result = JOBS[name](spark, small_dir)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("name", "table", "is_right", "accuracy"),
    [
        ("toxicity_scores", "labels", "predicted = toxic", 0.93),
        ("quality_scores", "labels", "predicted = quality", 0.97),
        ("document_languages", "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_dir, name, table, is_right, accuracy
):
    held_out_df = JOBS[name](spark, medium_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, medium_dir, table), "doc_id")
    assert labeled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


@pytest.mark.parametrize("size", [0, 3])
def test_empty_or_id_only_tables_return_one_row_per_id(
    spark, small_dir, tmp_path, size
):
    id_only_rows = [{"doc_id": n, "page_id": n, "item_id": n} for n in range(size)]
    data_dir = write_tables(tmp_path, small_dir, **dict.fromkeys(TABLES, id_only_rows))
    with ThreadPoolExecutor(4) as pool:
        jobs = [corpus_pipeline.run, *JOBS.values()]
        assert set(pool.map(lambda job: len(job(spark, data_dir).collect()), jobs)) == {
            size
        }


def test_cli_writes_job_result(spark, small_dir, output):
    main(["bpe_round_trip", small_dir, "--result", output])
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in rows
    ]
    assert_same_rows(
        spark.read.parquet(output).select("doc_id", "decoded_sha256"), expected
    )


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    # The toxic word and the password are synthetic.
    rng = Random(17)
    texts = [generate_text(rng, 100) + " grumblewart" * 4 * (n < 20) for n in range(80)]
    benchmark_text = generate_text(rng, 30)
    texts += [
        texts[30],
        f"{texts[31]} again",
        f"{benchmark_text} {generate_text(rng, 99)}",
        "pwd=qwerty12 ok",
    ]
    texts += EDGE_CASE_TEXTS
    documents = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path,
        small_dir,
        documents=[*documents, documents[40], {"text": "no id"}],
        labels=[{"doc_id": n, "toxic": int(n < 20)} for n in range(80)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    result = corpus_pipeline.run(spark, data_dir)
    expected = [(n, texts[n] or "") for n in [*range(20, 80), *range(84, len(texts))]]
    expected += [(83, "pwd=[REDACTED] ok"), (None, "no id")]
    assert sorted_rows(result.select("doc_id", "text")) == sorted_rows(expected)
    assert result.filter("n_tokens != size(token_ids)").isEmpty()
