"""Tests for positive-unlabelled (PU) learning and the quality classifier built on it."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import collect_sorted_rows
from voltledger.llm import positive_unlabelled, queries
from voltledger.llm.quality import QualityClassifier
from voltledger.llm.quality_features import FEATURES, extract_text_features


def ids(spark, doc_ids):
    return table(spark, zip(doc_ids), "doc_id long")


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_fit_recovers_prior_and_classes_without_negative_labels(spark, prior):
    rng = np.random.default_rng(7)
    is_positive = rng.random(6000) < prior
    x = rng.normal(size=(6000, 2)) + np.where(is_positive, 2.0, -2.0)[:, None] * [1, 0]
    is_trusted = is_positive & (rng.random(6000) < 0.3)
    train_df = table(
        spark, zip(x, is_trusted.tolist()), "features array<double>, trusted boolean"
    )
    model = positive_unlabelled.fit(train_df, n_features=2)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((x @ model.weights[1:] + model.weights[0] > 0) == is_positive) > 0.96


def test_features_are_normalized_by_text_length(spark):
    text = "Buy buy buy | NOW!!\n42, buy buy"
    docs = documents(spark, [(1, ""), (2, text), (3, "buy")])
    features = extract_text_features(col("text")).alias("features")
    empty_features, actual, _ = (
        row[1] for row in collect_sorted_rows(docs.select("doc_id", features))
    )
    byte_counts = {
        "symbols": 1,
        "exclamations": 2,
        "punctuation": 1,
        "capitals": 4,
        "digits": 2,
    }
    word_counts = {
        "letterless_words": 2,
        "short_words": 5,
        "doubled_words": 2,
        "repeated_pairs": 1,
    }
    expected = {
        name: n / (len(text) + 60)
        for name, n in (byte_counts | {"line_breaks": 1}).items()
    }
    expected |= {
        name: n / (8 + 10) for name, n in (word_counts | {"long_words": 0}).items()
    }
    assert dict(zip(FEATURES, actual)) == pytest.approx(
        expected | {"log_words": np.log(9)}
    )
    assert not any(empty_features)


def test_classifier_drops_low_quality_text_and_keeps_unlabelled_prose(spark):
    # Corrupt clean text in four ways. One extra document degrades only after a long clean prefix.
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: t.replace(" ", "$$ "),
    ]
    corruptions.append(lambda text: (text.split()[0] + " ") * 90)
    clean_rows = [(seed, generate_text(seed, 30 + seed)) for seed in range(300)]
    corrupted_rows = [
        (300 + seed, corruptions[seed % 4](generate_text(seed, 30 + 4 * seed)))
        for seed in range(80)
    ]
    corrupted_rows.append((400, generate_text(1, 5000) + " | menu" * 20_000))
    docs = documents(spark, clean_rows + corrupted_rows + EDGE_CASE_DOCUMENTS)
    classifier = QualityClassifier.fit(
        docs, ids(spark, [*range(0, 300, 2), 0, None, 5000])
    )
    scores = collect_sorted_rows(classifier.corpus_scores())
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902]
    filtered_df = classifier.keep(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.3
    ]
    assert (
        collect_sorted_rows(filtered_df.filter("doc_id <= 400"), "doc_id", "text")
        == clean_rows
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    scores_df = QualityClassifier.fit(
        documents(spark, rows), ids(spark, [])
    ).corpus_scores()
    assert [row.score for row in scores_df.collect()] == [0.5] * len(rows)


def test_quality_query_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    labels = dict(sample("labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    label_pred_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert len(scores) == len(sample("documents", "doc_id"))
    for label in (0, 1):
        assert (
            label_pred_pairs.count((label, label))
            >= 9 * label_pred_pairs.count((label, 1 - label)) + 5
        )
