"""A convolutional text classifier in NumPy (Kim, 2014), using hashed word embeddings.

Each word vector is the sum of the embeddings of the word's hash and its stems' hashes, so inflected
forms share parameters and no vocabulary is needed. Filters of several widths are convolved over the
words, k-max pooling keeps each filter's top activations (which distinguishes one isolated match
from several), and a logistic output layer combines them.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np

from regtrail.llm.additive_model import logistic

BUCKET_BITS = 20
DIMENSIONS = 8
# Stems are word prefixes of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 8)
FILTER_WIDTHS = np.repeat([1, 2, 3], 4)
KEPT_RESPONSES = 3
# Positions convolved per chunk, to bound memory use on very long texts.
STRETCH = 1 << 15

BATCH_SIZE = 32
# Oversampling factor for positive texts, which are rare and contain all the predictive features.
POSITIVE_WEIGHT = 4
CACHED_TEXTS = 1000
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.002
# Minimum document frequency for a bucket to get an embedding; rarer buckets would only overfit.
MIN_TEXTS = 2
# Smoothing: a pseudo-count of negative texts per bucket, which favours well-supported features.
PRIOR_TEXTS = 10
CUE_PASSES = 20

_IS_ALNUM = np.array([chr(code).isalnum() for code in range(1 << 16)])
_PLACE_FACTORS = np.full(64, 0x9E3779B97F4A7C15, np.uint64).cumprod()
_FORMS = 1 + len(STEM_LENGTHS)
_REACH = int(FILTER_WIDTHS.max())
_IN_FILTER = (np.arange(_REACH)[:, None, None] < FILTER_WIDTHS).astype(np.float32)


def word_buckets(text: bytes) -> np.ndarray:
    """Return the hash buckets of each word (a lowercased alphanumeric run) and its stems."""
    codes = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    in_word = _IS_ALNUM.take(codes, mode="clip")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    # Polynomial hash: each code point is weighted by its position in the word, so all word and
    # stem hashes can be computed as differences of a single prefix sum.
    bounds = np.concatenate([[0], starts, [len(codes)]])
    positions = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    prefix_sums = (
        codes * _PLACE_FACTORS.take(positions % len(_PLACE_FACTORS))
    ).cumsum()
    stem_ends = np.minimum(starts[:, None] + (len(codes), *STEM_LENGTHS), ends[:, None])
    hashes = prefix_sums[stem_ends - 1] - prefix_sums[starts - 1, None]
    hashes = (hashes ^ (hashes >> 32)) * _PLACE_FACTORS[: hashes.shape[1]]
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class TextCnn:
    """Model weights. ``rows`` maps buckets to embedding rows; unknown ones use all-zero row 0."""

    rows: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations after ReLU and their window start positions."""
        filters = np.arange(len(FILTER_WIDTHS))
        top_k = np.zeros((len(filters), KEPT_RESPONSES), np.float32)
        starts = np.zeros(top_k.shape, np.intp)
        for offset in range(0, len(buckets), STRETCH):
            activations = self._responses(
                buckets[offset : offset + STRETCH + _REACH - 1]
            )
            # Merge the running top-k with this chunk's activations.
            candidates = np.hstack([top_k, activations[:, :STRETCH]])
            prev_starts = starts.copy()
            for rank in range(KEPT_RESPONSES):
                i = candidates.argmax(axis=1)
                top_k[:, rank], candidates[filters, i] = candidates[filters, i], -np.inf
                prev = prev_starts[filters, i % KEPT_RESPONSES]
                starts[:, rank] = np.where(
                    i < KEPT_RESPONSES, prev, offset + i - KEPT_RESPONSES
                )
        return top_k, starts

    def probability(self, buckets: np.ndarray) -> float:
        return float(
            logistic(
                float(np.vdot(self.pool(buckets)[0], self.output) + self.output_bias)
            )
        )

    def _responses(self, buckets: np.ndarray) -> np.ndarray:
        """Return each filter's activation for the zero-padded window starting at each word."""
        vectors = self.embeddings.take(self.rows.take(buckets.T), axis=0).sum(axis=0)
        activations = self.kernels[0].T @ vectors.T + self.filter_bias[:, None]
        for offset in range(1, _REACH):
            activations[:, :-offset] += self.kernels[offset].T @ vectors[offset:].T
        return activations


def fit_text_cnn(
    texts: list[bytes], labels: np.ndarray, steps: int = 600, seed: int = 0
) -> TextCnn:
    """Train all weights with Adam. Training is deterministic for a given seed.

    Buckets use four times the memory of their text, so they are kept in a bounded LRU cache.
    """
    rng = np.random.default_rng(seed)
    model = _initialize_model(texts, labels, rng)
    if not texts:
        return model
    layers = [model.kernels, model.filter_bias, model.output, model.output_bias]
    optimizers = [_Adam(layer, LEARNING_RATE) for layer in layers]
    embedding_optimizer = _Adam(model.embeddings, EMBEDDING_RATE)
    get_buckets = lru_cache(CACHED_TEXTS)(word_buckets)
    sample_weights = np.where(labels, POSITIVE_WEIGHT, 1)
    batches = rng.choice(
        len(texts), (steps, BATCH_SIZE), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches):
        hashed_texts = [get_buckets(texts[i]) for i in batch]
        dense_grads, rows, embedding_grads = compute_gradients(
            model, hashed_texts, labels[batch]
        )
        for optimizer, grad in zip(optimizers, dense_grads):
            optimizer.descend(grad, step, steps)
        embedding_optimizer.descend(embedding_grads, step, steps, rows)
    return model


def compute_gradients(
    model: TextCnn, hashed_texts: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the dense layer gradients, the embedding rows used, and those rows' gradients.

    The loss is mean log loss. Gradients flow only through the windows selected by max pooling.
    """
    pooled = np.empty((len(hashed_texts), *model.output.shape), np.float32)
    windows = np.zeros((*pooled.shape, _REACH, _FORMS), np.intp)
    for i, buckets in enumerate(hashed_texts):
        pooled[i], starts = model.pool(buckets)
        positions = starts[..., None] + np.arange(_REACH)
        in_bounds = positions < len(buckets)
        windows[i][in_bounds] = model.rows[buckets[positions[in_bounds]]]

    logits = np.einsum("bfk,fk->b", pooled, model.output) + model.output_bias
    grad_logits = (logistic(logits) - labels) / len(hashed_texts)
    grad_pooled = grad_logits[:, None, None] * model.output * (pooled > 0)
    vectors = model.embeddings[windows].sum(axis=-2)
    grad_kernels = np.einsum("bfk,bfkod->odf", grad_pooled, vectors) * _IN_FILTER
    grad_vectors = np.einsum("bfk,odf->bfkod", grad_pooled, model.kernels)

    rows, inverse = np.unique(windows, return_inverse=True)
    grad_lookups = np.repeat(
        grad_vectors.reshape(-1, DIMENSIONS), windows.shape[-1], axis=0
    )
    grad_rows = np.column_stack(
        [np.bincount(inverse.ravel(), grads) for grads in grad_lookups.T]
    )
    grad_output = np.einsum("b,bfk->fk", grad_logits, pooled)
    dense_grads = [
        grad_kernels,
        grad_pooled.sum(axis=(0, 2)),
        grad_output,
        grad_logits.sum(),
    ]
    return dense_grads, rows[rows > 0], grad_rows[rows > 0]


def _initialize_model(
    texts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialise small random weights, with filters biased towards likely positive features.

    Among thousands of words, a predictive word would rarely survive max pooling by chance and so
    would never be learned. Whole words and each stem length get one embedding dimension that is
    initialised to their estimated predictive strength.
    """
    doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    for text in texts:
        doc_freq[word_buckets(text).ravel()] += 1
    is_frequent = doc_freq >= MIN_TEXTS
    rows = (is_frequent.cumsum() * is_frequent).astype(np.int32)
    positives = [rows[word_buckets(text)] for text in compress(texts, labels)]

    embeddings = 0.01 * rng.standard_normal(
        (is_frequent.sum() + 1, DIMENSIONS), np.float32
    )
    for form in range(_FORMS):
        form_rows = [np.unique(words[:, form]) for words in positives]
        embeddings[:, form] = _estimate_cue_strengths(
            form_rows, np.r_[np.inf, doc_freq[is_frequent]]
        )
    embeddings[0] = 0
    kernels = rng.normal(0, 0.1, (_REACH, DIMENSIONS, len(FILTER_WIDTHS))).astype(
        np.float32
    )
    kernels[:, :_FORMS] += 0.5 / FILTER_WIDTHS
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return TextCnn(
        rows,
        embeddings,
        kernels * _IN_FILTER,
        filter_bias=np.zeros(len(FILTER_WIDTHS), np.float32),
        output=np.full((len(FILTER_WIDTHS), KEPT_RESPONSES), 0.2, np.float32),
        output_bias=np.array(prior_log_odds, np.float32),
    )


def _estimate_cue_strengths(
    positives: list[np.ndarray], doc_freq: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each embedding row alone makes a text positive (noisy-OR).

    Credit for each positive label is distributed over the text's rows, so a word that only
    co-occurs with predictive words, as in a group of near-duplicates, converges to zero.
    """
    strengths = None
    for _ in range(CUE_PASSES):
        expected_counts = np.zeros(len(doc_freq))
        for rows in positives:
            row_strengths = 1.0 if strengths is None else strengths[rows]
            expected_counts[rows] += row_strengths / max(
                1 - np.prod(1 - row_strengths), 0.01
            )
        strengths = expected_counts / (doc_freq + PRIOR_TEXTS)
    return strengths


class _Adam:
    """Adam (Kingma and Ba, 2015) for one array, with linear learning rate decay to zero."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights, self.rate = weights, learning_rate
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def descend(self, grad: np.ndarray, step: int, steps: int, rows=...) -> None:
        self.mean[rows] = first_moment = 0.9 * self.mean[rows] + 0.1 * grad
        self.square[rows] = second_moment = 0.99 * self.square[rows] + 0.01 * grad**2
        denominator = np.sqrt(second_moment / (1 - 0.99 ** (step + 1))) + 1e-4
        step_size = self.rate * (1 - step / steps) / (1 - 0.9 ** (step + 1))
        self.weights[rows] -= step_size * first_moment / denominator
