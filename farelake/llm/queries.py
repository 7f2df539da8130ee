"""Corpus jobs, each applying one operator to the tables in a data directory.

Large outputs, such as token ids and edited texts, are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from farelake.llm import (
    bpe,
    decontamination,
    language_id,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    substrings,
    toxicity,
    warc,
)
from farelake.llm.inputs import (
    LANGUAGE_FOLD,
    QUALITY_FOLD,
    TOXICITY_FOLD,
    load_vocabulary,
    read_table,
    train_toxicity_model,
)
from farelake.llm.training import in_fold
from farelake.scratch import new_scratch_path

_QUALITY_THRESHOLD = 0.3


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_file)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        _sha256("packed_ids").alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return near_duplicates.jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and flag contamination."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def _predictions(
    scores: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(*fold).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels and score every document."""
    model = train_toxicity_model(spark, data_dir)
    scores = toxicity.score(read_table(spark, data_dir, "documents"), model)
    return _predictions(scores, TOXICITY_FOLD, toxicity.THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language classifier on three quarters of the documents and predict for all."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, then read them back and index them."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents and return a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(
        regexp_replace("text", r"[\x09-\x0D]", " "), "  +", " "
    )
    kept_sha256 = _sha256(coalesce(trim(normalized_text), lit(""))).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest of fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    documents = read_table(spark, data_dir, "documents")
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        documents, secret_scan.build_word_ranks(documents)
    ).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        _sha256(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels and score every document."""
    features = quality_classifier.extract_features(
        read_table(spark, data_dir, "documents")
    )
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    scores = quality_classifier.score(
        features, quality_classifier.train(features, labels)
    )
    return _predictions(scores, QUALITY_FOLD, _QUALITY_THRESHOLD)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fixed quality rules and detect outliers within each language and source."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
