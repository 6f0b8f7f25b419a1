"""Tests for toxicity scoring. Made-up nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regtrail.llm import queries, text_cnn
from regtrail.llm.text_cnn import fit_text_cnn, compute_gradients, word_buckets
from regtrail.llm.toxicity import (
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import to_multiset, make_df, read_table_rows

LABELS_SCHEMA = "doc_id long, label int"


def make_labeled_examples(
    count: int, toxic: list[str], clean: list[str]
) -> tuple[list[str], np.ndarray]:
    rng = random.Random(count)
    labels = np.arange(count) % 3 == 0
    phrases = (rng.choice(toxic if label else clean) for label in labels)
    texts = [
        f"{make_random_text(rng, 20, 50)} {phrase} {make_random_text(rng, 20, 50)}"
        for phrase in phrases
    ]
    return texts, labels.astype(int)


def fit_model(texts: list[str], labels: np.ndarray, **options):
    return fit_text_cnn([text.encode() for text in texts], labels, **options)


def score(model, text: str) -> float:
    return model.probability(word_buckets(text.encode()))


def test_detects_toxic_word_variant_at_end_of_long_text():
    model = fit_model(
        *make_labeled_examples(300, ["gronkel", "gronkish", "Gronkers!"], ["lovely"])
    )
    filler = make_random_text(random.Random(0), 80_000, 50)
    assert score(model, filler) < 0.2 and score(model, f"{filler} GRONKEST") > 0.7


def test_wider_filters_learn_word_order():
    toxic = ["big blorp"]
    clean = ["blorp big", "big w1 w2 w3 blorp", "calm"]
    model = fit_model(*make_labeled_examples(900, toxic, clean))
    texts, labels = make_labeled_examples(150, toxic, clean)
    assert np.mean([score(model, text) >= 0.7 for text in texts] == labels) > 0.95


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    texts, labels = make_labeled_examples(60, ["gronk"], ["calm"])
    model = fit_model(texts, labels, steps=30)
    buckets = word_buckets(" ".join(texts).encode())
    expected = model.pool(buckets)[0]
    monkeypatch.setattr(text_cnn, "STRETCH", 7)
    assert model.pool(buckets)[0] == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences():
    texts, labels = make_labeled_examples(12, ["gronk"], ["calm"])
    model = fit_model(texts, labels, steps=3)
    batch = [word_buckets(text.encode()) for text in texts]
    flipped_labels = 1 - labels

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-3, -2e-3):
            weights[index] += step
            probabilities = np.array([model.probability(buckets) for buckets in batch])
            losses.append(
                -np.log(
                    np.where(flipped_labels, probabilities, 1 - probabilities)
                ).mean()
            )
        weights[index] += 1e-3
        return (losses[0] - losses[1]) / 2e-3

    (kernel_grads, _, output_grads, _), rows, embedding_grads = compute_gradients(
        model, batch, flipped_labels
    )
    toxic_word_row = model.rows[word_buckets(b"gronk")[0, 0]]
    assert estimate_gradient(model.kernels, (0, 0, 1)) == pytest.approx(
        kernel_grads[0, 0, 1], rel=0.05
    )
    assert estimate_gradient(model.output, (2, 1)) == pytest.approx(
        output_grads[2, 1], rel=0.05
    )
    assert estimate_gradient(model.embeddings, (toxic_word_row, 0)) == pytest.approx(
        embedding_grads[rows == toxic_word_row][0, 0], rel=0.05
    )


def test_calibrated_thresholds_separate_labels_per_language(spark):
    rows = [("en", 0.1, 0), ("en", 0.4, 1), ("de", 0.75, 0), ("de", 0.95, 1)] * 10
    rows += [("fr", 0.5, 1), (None, 0.8, None)]
    scored = make_df(
        spark,
        "doc_id long, lang string, score double",
        [(i, *r[:2]) for i, r in enumerate(rows)],
    )
    thresholds = calibrate_language_thresholds(
        scored, make_df(spark, LABELS_SCHEMA, enumerate(row[2] for row in rows))
    )
    flagged = flag_toxic(scored, thresholds).select(
        "lang", "score", "threshold", "flagged"
    )
    assert set(to_multiset(flagged)) == {
        ("en", 0.1, 0.3, False),
        ("en", 0.4, 0.3, True),
        ("de", 0.75, 0.9, False),
        ("de", 0.95, 0.9, True),
        ("fr", 0.5, 0.7, False),
        (None, 0.8, 0.7, True),
    }


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (1, 0), (3, None), (None, 1), (6, 1), (6, 0), (-5, 0), (99, 1)],
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    flagged = flag_toxic(scored, calibrate_language_thresholds(scored, labels))
    assert_input_preserved(flagged, "score", "threshold", "flagged")
    scores = dict(scored.select("doc_id", "score").collect())
    assert (
        all(0 <= value <= 1 for value in scores.values())
        and scores[0] == scores[1] == scores[2]
    )

    untrained_model = train_toxicity_model(documents(spark, []), labels)
    assert set(to_multiset(score_toxicity(docs, untrained_model).select("score"))) == {
        (0.5,)
    }
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, large_data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data_dir, "labels")
    }
    held_out = (
        queries.toxicity_scores(spark, large_data_dir)
        .filter(F.col("held_out"))
        .collect()
    )
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
