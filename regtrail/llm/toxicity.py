"""A toxicity classifier with one multilingual convolutional model and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtrail.llm.documents import iter_text_bytes, text_or_empty
from regtrail.llm.text_cnn import TextCnn, fit_text_cnn, word_buckets
from regtrail.llm.training import sample_labelled_documents, clean_labels
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32 << 20
SAMPLE_PIECES = 16
DEFAULT_THRESHOLD = 0.7
CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]
# Minimum examples per class (toxic and clean) for a language to get its own threshold.
MIN_EXAMPLES = 10


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextCnn:
    """Train a model from ``doc_id, label`` rows, where 1 is toxic and 0 is clean.

    The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total. Null labels
    are ignored and examples are deduplicated. With no labels, the model always predicts 0.5.
    """
    text_bytes = F.octet_length("value")
    sample = (
        sample_labelled_documents(
            docs, labels, text_or_empty().cast("binary"), max_rows
        )
        .filter(text_bytes <= max_bytes // 8)
        .withColumn("bytes_so_far", F.sum(text_bytes).over(Window.orderBy("draw")))
        .filter(F.col("bytes_so_far") <= max_bytes)
    )
    # Fetch one partition at a time so the JVM does not hold several copies of the whole sample.
    rows = (
        sample.repartition(SAMPLE_PIECES)
        .select("draw", "value", "label")
        .toLocalIterator()
    )
    sorted_rows = sorted((id_hash, bytes(text), label) for id_hash, text, label in rows)
    examples = dict.fromkeys(row[1:] for row in sorted_rows)
    return fit_text_cnn(
        [text for text, _ in examples], np.array([label for _, label in examples])
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that each text is toxic, without a shuffle.

    The score depends only on the text. Null, empty or wordless texts are scored with all filter
    activations at zero. Long texts are not truncated, duplicate rows get equal scores, and empty
    input produces empty output. An existing ``score`` column is replaced.

    The model is broadcast; its size is bounded by the number of hash buckets.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        network = TextCnn(**model_broadcast.value)
        scores = [
            network.probability(word_buckets(text)) for text in iter_text_bytes(texts)
        ]
        return pa.array(scores, pa.float64())

    return docs.withColumn("score", toxicity_score(text_or_empty()))


def calibrate_language_thresholds(
    scored_docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``lang, threshold``, minimising misclassifications on each language's labelled rows.

    Ties are broken by taking the middle threshold. Languages with too few examples are omitted.
    """
    is_toxic = F.col("label") == 1
    error_counts = [
        F.count_if((F.col("score") >= t) != is_toxic) for t in CANDIDATE_THRESHOLDS
    ]
    optimal = F.filter(
        F.lit(CANDIDATE_THRESHOLDS),
        lambda _, i: F.col("mistakes")[i] == F.array_min("mistakes"),
    )
    return (
        scored_docs.select("doc_id", "lang", "score")
        .join(clean_labels(labels), "doc_id")
        .filter(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(
            F.array(*error_counts).alias("mistakes"),
            F.least(F.count_if(is_toxic), F.count_if(~is_toxic)).alias("examples"),
        )
        .filter(F.col("examples") >= MIN_EXAMPLES)
        .select(
            "lang", F.get(optimal, (F.size(optimal) / 2).cast("int")).alias("threshold")
        )
    )


def flag_toxic(
    scored_docs: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each row's language ``threshold`` and set ``flagged`` to ``score >= threshold``.

    Null or uncalibrated languages fall back to ``default``.
    """
    joined_df = spread_join(
        scored_docs.drop("threshold"),
        materialize(thresholds),
        ["lang"],
        "doc_id",
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )
