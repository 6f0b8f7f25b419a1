import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regtrail.llm import queries
from regtrail.llm.additive_model import fit_additive_model
from regtrail.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from regtrail.llm.training import sample_labelled_documents
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import to_multiset, make_df, read_table_rows


def held_out_accuracy(label_fn, **fit_options) -> float:
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = label_fn(features).astype(int)
    model = fit_additive_model(features[:3000], labels[:3000], **fit_options)
    return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])


def test_additive_model_fits_nonlinear_effect():
    assert held_out_accuracy(lambda x: np.sin(3 * x[:, 1]) > 0, pairs=0) > 0.97


def test_feature_interaction_requires_pairwise_term():
    def has_opposite_signs(x):
        return (x[:, 0] > 0) != (x[:, 3] > 0)

    assert held_out_accuracy(has_opposite_signs, pairs=0) < 0.6
    assert held_out_accuracy(has_opposite_signs, pairs=1) > 0.97


def test_features_are_extracted_from_full_text():
    features = dict(
        zip(FEATURES, extract_text_features(b"Go on.\n" * 50_000 + b"$$ $$ 12!"))
    )
    assert (
        features["symbols"] == 4 / 250_007 and features["doubled_words"] == 1 / 100_003
    )
    assert features["repeated_lines"] == pytest.approx(1 - 2 / 50_001)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, map(str, range(200)))
    labels_df = spark.range(100, 900).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label")
    )
    sample, repartitioned_sample = (
        to_multiset(sample_labelled_documents(df, labels_df, F.col("text"), 30))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample == repartitioned_sample and sample.total() == 30


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    rows = [(0, 0), (1, 0), (3, None), (None, 1), (4, 1), (6, 1), (6, 1), (99, 0)]
    labels_df = make_df(spark, "doc_id long, label int", rows)
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels_df))
    assert_input_preserved(scored_df, "score")
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert 0 <= scores[0] == scores[1] == scores[2] < 0.5 < scores[4] <= 1

    untrained_model = train_quality_model(documents(spark, []), labels_df)
    assert set(
        to_multiset(score_quality(docs_df, untrained_model).select("score"))
    ) == {(0.5,)}
    assert score_quality(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, large_data_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(large_data_dir, "labels")
    }
    rows = queries.quality_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    is_correct = [
        row.predicted == labels_by_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean(is_correct) > 0.99
