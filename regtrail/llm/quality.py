"""Document quality classifier that scores whole-text statistics with an additive model."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.llm.additive_model import AdditiveModel, fit_additive_model
from regtrail.llm.documents import iter_text_bytes, text_or_empty
from regtrail.llm.training import sample_labelled_documents

MAX_TRAINING_ROWS = 20_000

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "words_per_line",
    "repeated_lines",
    "ended_lines",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in CHARACTER_CLASSES.values()]
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a quality model on ``doc_id, label`` rows, where 1 is high quality and 0 is low.

    Samples at most ``max_rows`` labelled documents and collects only their features to the driver.
    Null labels are ignored and duplicates count once. With no labels, every score is 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, labels, _make_features_udf()(text_or_empty()), max_rows
    )
    examples = sample_df.toArrow().sort_by("draw")
    features = (
        examples["value"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, without a shuffle.

    Scores depend only on the text. Null or empty text is scored with an all-zero feature vector.
    Long text is not truncated, duplicate rows get equal scores, and empty input gives empty output.
    An existing ``output_col`` is overwritten.
    """

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(build_feature_matrix(texts)))

    return docs.withColumn(output_col, quality_score(text_or_empty()))


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    return np.array(
        [extract_text_features(text) for text in iter_text_bytes(texts)]
    ).reshape(-1, len(FEATURES))


def extract_text_features(text: bytes) -> list[float]:
    """Compute ``FEATURES`` for one text. They are structural, so they apply to any language."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_counts = Counter(words)
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        *(class_counts / word_lengths.sum()),
        math.log1p(len(words)),
        word_lengths.mean(),
        np.mean(word_lengths <= 3),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]


def _make_features_udf():
    @F.arrow_udf("array<double>")
    def quality_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(build_feature_matrix(texts)), pa.list_(pa.float64()))

    return quality_features
