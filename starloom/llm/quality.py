"""Quality classifier: a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent factor vector, and each pair of features in a document contributes
the inner product of their vectors. The identity (square of the sum - sum of the squares) / 2 computes all
pairwise interactions in linear time. The model can therefore learn that a word is neutral in prose but
predictive in a list of links, without materialising feature crosses.

The model is fitted on a bounded sample. Scoring is a single pass over all texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, log2, rint, xxhash64
from pyspark.sql.types import NumericType

from starloom.llm.arrays import (
    expand_runs,
    flatten_lists,
    counts_to_offsets,
    rolling_hashes,
    mix64,
)
from starloom.llm.frames import annotate, named
from starloom.llm.sampling import sample_training_data
from starloom.llm.texts import (
    KINDS,
    Characters,
    Texts,
    Words,
    iter_chunks,
    iter_text_parts,
    owners,
)
from starloom.session import scratch_table

MAX_EXAMPLES, MAX_SAMPLE_BYTES = 10_000, 32 << 20
FACTORS, HASH_BITS = 8, 17
# One frequency per character class, plus seven word-level statistics.
NUM_STATISTICS = len(KINDS) + 7
# Clip standardised statistics to this many standard deviations so that outliers cannot dominate the score.
MAX_Z_SCORE = 6
EPOCHS, MIN_STEPS, BATCH_ROWS = 3, 300, 64
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.002
FACTOR_DECAY = 0.01


class Features(NamedTuple):
    """Sparse feature rows in flat arrays. Each row holds its statistics, then its hashed words and metadata."""

    index: np.ndarray
    value: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        row_idx, offset_in_row = expand_runs(self.counts[rows])
        entries = counts_to_offsets(self.counts)[rows][row_idx] + offset_in_row
        return Features(self.index[entries], self.value[entries], self.counts[rows])


@dataclass
class QualityModel:
    """A fitted factorisation machine. It takes about 5 MB regardless of corpus size."""

    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, features: Features) -> Features:
        value = features.value.copy()
        is_statistic = features.index < NUM_STATISTICS
        z_scores = (
            value[is_statistic].reshape(-1, NUM_STATISTICS) - self.centre
        ) / self.spread
        value[is_statistic] = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE).ravel()
        return features._replace(value=value)

    def evaluate(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the value-weighted sum of factor vectors for each standardised row."""
        starts = counts_to_offsets(features.counts)[:-1]
        terms = self.factors.take(features.index, axis=0) * features.value[:, None]
        unary_terms = (
            self.weights[features.index] * features.value
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        sums = np.add.reduceat(terms, starts)
        return (
            self.bias
            + np.add.reduceat(unary_terms, starts)
            + np.einsum("ij,ij->i", sums, sums) / 2,
            sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents totalling at most ``max_bytes``.

    Null labels and labels without a matching document are ignored. Multiple labels for one id are averaged.
    With no training examples, every text scores 0.5.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``quality`` (0 or 1).
        metadata: Extra feature columns of ``docs``. Numeric columns are binned by magnitude; others are categorical.
        max_examples: Maximum number of rows in the training sample.
        max_bytes: Maximum total size of the sampled text, in bytes.
    """
    avg_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled = (
        avg_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", *_input_columns(docs, metadata))
        .join(broadcast(sampled), "doc_id")
        .drop("doc_id")
    )
    with scratch_table(examples) as staged:
        return _train_model(
            sample_training_data(staged, max_examples, max_bytes), list(metadata)
        )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``score`` column: the probability that the row's full ``text`` would be labelled 1.

    Null text is scored as empty text, and null metadata is treated as its own category. Rows are scored
    independently, so duplicate rows get the same score.
    """

    def score_batch(text: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        return [
            _sigmoid(
                model.evaluate(model.standardised(extract_features(text, metadata)))[0]
            )
        ]

    return annotate(
        docs, _input_columns(docs, model.metadata), score_batch, "score double", keep
    )


def extract_features(text: pa.Array, metadata: pa.Array) -> Features:
    """Extract features from texts and their lists of metadata hashes. Word features are L2-normalised per text."""
    (words, char_counts), n_rows = _extract_words_and_char_counts(text), len(text)
    word_rows = owners(words.offsets)
    n_words = np.diff(words.offsets)
    term_keys, term_counts = np.unique(
        word_rows << HASH_BITS | _slots(words.hashes), return_counts=True
    )
    term_rows = term_keys >> HASH_BITS
    term_freq = term_counts / n_words[term_rows]

    def average_per_word(
        row_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_idx, values, n_rows) / np.maximum(n_words, 1)

    trigrams = (rolling_hashes(words.hashes, 3) >> 24).astype(np.int64)
    trigrams = np.sort(
        (word_rows[2:] << 40 | trigrams)[word_rows[2:] == word_rows[:-2]]
    )
    statistics = np.column_stack(
        [
            np.sqrt(
                char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
            ),
            np.log1p(n_words),
            1 / np.sqrt(1 + n_words),
            average_per_word(word_rows, words.lengths),
            average_per_word(word_rows, words.lengths <= 3),
            average_per_word(term_rows),
            np.sqrt(np.bincount(term_rows, term_freq**2, n_rows)),
            average_per_word(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40),
        ]
    )

    tags, tags_per_row = flatten_lists(metadata)
    row, stat_idx = expand_runs(np.full(n_rows, NUM_STATISTICS))
    row = np.concatenate([row, term_rows, np.repeat(np.arange(n_rows), tags_per_row)])
    index = np.concatenate(
        [
            stat_idx,
            NUM_STATISTICS + term_keys % (1 << HASH_BITS),
            NUM_STATISTICS + _slots(mix64(tags)),
        ]
    )
    value = np.concatenate(
        [statistics.ravel(), np.sqrt(term_freq), np.ones(len(tags))], dtype=np.float32
    )
    order = np.argsort(row, kind="stable")
    return Features(index[order].astype(np.int32), value[order], np.bincount(row))


def _extract_words_and_char_counts(text: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of each text and its character counts by class."""
    word_parts = []
    char_counts = np.zeros((len(text), len(KINDS)))
    for chars in map(Characters.of, iter_text_parts(Texts.of(text).strings())):
        word_parts.append(chars.words())
        char_counts += [
            np.bincount(kinds, None, len(KINDS))
            for kinds in np.split(chars.kinds, chars.offsets[1:-1])
        ]
    return Words.joined(word_parts), char_counts


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    def hash_column(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return xxhash64(lit(name), value)

    return [
        col("text").cast("string").alias("text"),
        array(*map(hash_column, metadata)).cast("array<long>").alias("tags"),
    ]


def _train_model(sample: pa.Table, metadata: list[str]) -> QualityModel:
    """Minimise the log loss with AdaGrad, over mini-batches sampled with a fixed seed."""
    parameters = np.zeros((NUM_STATISTICS + (1 << HASH_BITS), 1 + FACTORS), np.float32)
    weights = parameters[:, 0].copy()
    factors = parameters[:, 1:].copy()
    model = QualityModel(
        metadata,
        np.zeros(NUM_STATISTICS),
        np.ones(NUM_STATISTICS),
        0.0,
        weights,
        factors,
    )
    if not len(sample):
        return model

    parts = [
        extract_features(chunk["text"], chunk["tags"])
        for chunk in iter_chunks(sample.to_batches(), "text")
    ]
    features = Features(*map(np.concatenate, zip(*parts)))
    labels = sample["label"].to_numpy().clip(0, 1)
    statistics = features.value[features.index < NUM_STATISTICS].reshape(
        -1, NUM_STATISTICS
    )
    model.centre, model.spread = statistics.mean(axis=0), statistics.std(axis=0) + 0.01
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = model.standardised(features)
    rng = np.random.default_rng(0)
    seen_features = np.flatnonzero(np.bincount(features.index))
    factors[seen_features] = rng.normal(0, 0.01, (len(seen_features), FACTORS))

    grad_sq_sum = parameters + 0.1
    for _ in range(max(MIN_STEPS, EPOCHS * len(labels) // BATCH_ROWS)):
        rows = rng.integers(len(labels), size=BATCH_ROWS)
        active_features, gradient, bias_gradient = _compute_gradients(
            model, features.take(rows), labels[rows]
        )
        grad_sq_sum[active_features] += gradient**2
        step = LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_features])
        weights[active_features] -= step[:, 0]
        factors[active_features] -= step[:, 1:]
        model.bias -= LEARNING_RATE * bias_gradient
    return model


def _compute_gradients(
    model: QualityModel, batch: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the batch's active feature indices, their weight and factor gradients, and the bias gradient."""
    log_odds, factor_sums = model.evaluate(batch)
    error = (_sigmoid(log_odds) - labels) / len(labels)
    row = np.repeat(np.arange(len(labels)), batch.counts)
    active_features, column = np.unique(batch.index, return_inverse=True)
    weighted_error = error[row] * batch.value
    active_factors = model.factors[active_features]
    weight_grad = (
        np.bincount(column, weighted_error)
        + WEIGHT_DECAY * model.weights[active_features]
    )
    factor_grad = np.column_stack(
        [np.bincount(column, weighted_error * sums[row]) for sums in factor_sums.T]
    )
    factor_grad += (FACTOR_DECAY - np.bincount(column, weighted_error * batch.value))[
        :, None
    ] * active_factors
    return (
        active_features,
        np.column_stack([weight_grad, factor_grad]).astype(np.float32),
        float(error.sum()),
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).astype(np.int64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds.astype(np.float64)))
