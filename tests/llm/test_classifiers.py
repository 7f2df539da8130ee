"""Test the trained models on held-out texts. The languages, insults and junk text are synthetic."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import language_id, quality_classifier, toxicity
from farelake.llm.training import sample_labelled_texts
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    vocabulary,
    words,
)

INSULTS = ["grumblewart", "snivelpox", "dolthead"]
SYLLABLES = {"aa": "ka ri to mu ne", "bb": "ak ir ot um en", "cc": "же ло ва ми ру"}
VOCABULARIES = {
    lang: vocabulary(Random(lang), syllables) for lang, syllables in SYLLABLES.items()
}


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, f"text {n:0100}", int(n % 20 == 0)) for n in range(2000)] + [
        (-1, "x" * 10**5, 1)
    ]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = sample_labelled_texts(labelled_df, labelled_df, 16_000)
    assert sample.nbytes <= 16_000 and min(np.bincount(sample["label"])) > 30
    assert sample.equals(
        sample_labelled_texts(
            labelled_df.repartition(5), labelled_df.union(labelled_df), 16_000
        )
    )


def test_detects_toxic_texts_with_unseen_spellings(spark):
    rng = Random(10)

    def make_text(insults: list[str]) -> str:
        text_words = words(rng, rng.randint(30, 200))
        for position in range(0, len(text_words) if insults else 0, 25):
            text_words[position] = rng.choice(insults)
        return " ".join(text_words)

    texts = [make_text(INSULTS * (n % 5 == 0)) for n in range(300)]
    train_df = documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (301, 0),
    ]
    model = toxicity.train(train_df, table(spark, labels, "doc_id long, toxic long"))

    insult_lists = [[], INSULTS, ["Grumblewarts!", "snivelp0x", "dolthed"]]
    texts = [make_text(insults) for insults in insult_lists for _ in range(30)]
    test_df = documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    scores = np.array(sorted_rows(toxicity.score(test_df, model)))[:, 1]
    assert (
        scores[:30].max() < 0.3
        and scores[30:60].min() > 0.9
        and scores[90:].max() < 0.5
    )
    assert np.mean(scores[60:90] >= toxicity.THRESHOLD) >= 0.9
    non_toxic_df = toxicity.drop_toxic(test_df, model)
    assert non_toxic_df.columns == test_df.columns and non_toxic_df.count() == sum(
        scores < toxicity.THRESHOLD
    )


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(0, 1), (3, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, share
):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    features_df = quality_classifier.extract_features(docs_df)
    cases = [(toxicity, docs_df, "toxic"), (quality_classifier, features_df, "quality")]
    for classifier, df, label_col in cases:
        model = classifier.train(
            df, table(spark, marks, f"doc_id long, {label_col} long")
        )
        assert np.array(classifier.score(df, model).collect())[:, 1] == pytest.approx(
            share
        )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(11)
    weights = language_id.init_weights(3, 4, rng)
    weights = language_id.Weights(*(5 * w.astype(float) for w in weights))
    symbols = rng.integers(97, 100, (7, 2))
    targets = np.array([2, 0])

    def compute_loss(perturbed_weights: language_id.Weights) -> float:
        probabilities = language_id.position_probabilities(perturbed_weights, symbols)
        return -np.log(probabilities[targets, :, [0, 1]]).mean()

    gradients = language_id.compute_gradients(weights, symbols, targets)
    for name, weight, gradient in zip(weights._fields, weights, gradients):
        perturbation = 1e-6 * rng.normal(size=weight.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: weight + delta}))
            for delta in (perturbation, -perturbation)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_distinguishes_languages_with_same_alphabet_per_position(spark):
    rng = Random(12)
    langs = list(VOCABULARIES) * 40
    rows = [
        (n, generate_text(rng, 40, VOCABULARIES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (200, None, "aa"),
        (201, "text", None),
        (None, "text", "dd"),
        rows[0],
    ]
    train_df = table(
        spark, rows[:60] + edge_case_rows, "doc_id long, text string, lang string"
    )
    model = language_id.train(train_df, steps=80)

    mixed_segments = generate_text(rng, 20_000, VOCABULARIES["aa"]), generate_text(
        rng, 30_000, VOCABULARIES["bb"]
    )
    texts = [*(row[1] for row in rows[60:]), " ".join(mixed_segments), *EDGE_CASE_TEXTS]
    predictions = sorted_rows(
        language_id.identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [row[1] for row in predictions[:61]] == [*langs[60:], "bb"]
    assert [row[1:] == ("und", 0) for row in predictions[61:]] == [1, 1, 1, 0, 1, 0, 0]
    assert predictions[60][2] == pytest.approx(0.6, abs=0.05)

    mixed_and_null_df = documents(spark, [(1, texts[60]), (2, None)])
    (_, spans), (_, null_text_spans) = sorted_rows(
        language_id.label_positions(mixed_and_null_df, model)
    )
    predicted_labels = np.repeat(
        [span[2] for span in spans], [end - start for start, end, _ in spans]
    )
    expected_labels = np.repeat(
        ["aa", "bb"], [len(mixed_segments[0]) + 1, len(mixed_segments[1])]
    )
    assert np.mean(predicted_labels == expected_labels) > 0.95 and not null_text_spans


def test_gaussian_quality_classifier_separates_junk_from_prose(spark):
    rng = Random(13)
    transforms = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: t[:9] * 60,
        *[str] * 6,
    ]
    texts = [
        transforms[n % 9](generate_text(rng, rng.randint(40, 400))) for n in range(450)
    ]
    is_prose = np.arange(450) % 9 > 2
    labels = [
        *enumerate(is_prose[:300].astype(int).tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    features_df = quality_classifier.extract_features(
        documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    )
    model = quality_classifier.train(
        features_df, table(spark, labels, "doc_id long, quality long")
    )

    scores = np.array(sorted_rows(quality_classifier.score(features_df, model)))[:, 1]
    assert np.array_equal(scores[300:450] >= 0.3, is_prose[300:])
    assert np.all((scores >= 0) & (scores <= 1))
    train_features = quality_classifier.compute_features(pa.array(texts[:300]))
    assert model.means[1] == pytest.approx(train_features[is_prose[:300]].mean(axis=0))


def test_toxicity_fit_does_not_hold_all_ngrams_in_memory():
    rng, labels = Random(11), np.arange(4000) % 2
    vocab = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(2000)
    ]
    texts = [
        " ".join(rng.choices(vocab, k=60) + INSULTS * label)
        for label in labels.tolist()
    ]
    texts = pa.array(texts)
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    assert np.array_equal(
        toxicity.predict(model, texts) >= toxicity.THRESHOLD, labels == 1
    )
