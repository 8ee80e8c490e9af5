"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The kernel counts the distinct character n-grams of length one to three shared by two texts,
normalised so that self-similarity is 1. It is approximated with the Nystroem method from a small set
of landmark texts, and a one-vs-rest ridge regression is fitted per language in that feature space.

Inference takes two matrix products per chunk: presence features by landmarks, then kernel values by weights.
The model is fitted on a bounded sample. All texts are then scored in full, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import HASH_BASE, counts_to_offsets
from starloom.llm.frames import annotate
from starloom.llm.sampling import sample_training_data
from starloom.llm.texts import Characters, Texts, iter_chunks, owners

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
MAX_SAMPLE_BYTES = 32 << 20
EXAMPLES_PER_LANGUAGE = 1000
NUM_LANDMARKS = 256
MAX_GRAM, SLOT_BITS = 3, 16
RIDGE_PENALTY = 0.01
# Regression targets are 0 and 1, so the softmax is sharpened to map a clear margin to a confidence near 1.
INVERSE_TEMPERATURE = 10
# Bytes of text per inference chunk, and characters per n-gram hashing block.
CHUNK_BYTES, BLOCK_CHARACTERS = 1 << 18, 1 << 15


@dataclass
class LanguageModel:
    """A fitted language classifier. Its size is bounded by the landmark and hash slot counts, not the corpus size.

    Attributes:
        languages: Sorted class labels.
        slots: Hash slots of the n-grams present in at least one landmark.
        landmarks: Presence matrix with one row per slot and one column per landmark.
        weights: Kernel weights with one row per landmark and one column per language.
    """

    languages: list[str]
    slots: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    landmarks: int = NUM_LANDMARKS,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, sampling at most ``max_examples`` rows and ``max_bytes`` in total.

    Examples and ``landmarks`` are drawn round-robin by language, so rare languages are represented. Allow
    a few dozen landmarks per language. Rows with a null language or no letters are ignored.
    """
    examples = docs.select(
        col("text").cast("string"), col("lang").cast("string").alias("label")
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = sample_training_data(
        examples, max_examples, max_bytes, EXAMPLES_PER_LANGUAGE
    )
    if not len(sample):
        return LanguageModel(
            [], np.empty(0, np.int64), np.empty((0, 0), bool), np.empty((0, 0))
        )

    def iter_features(table: pa.Table) -> Iterator[np.ndarray]:
        return map(
            presence,
            (
                Texts.of(chunk["text"]).strings()
                for chunk in iter_chunks(table.to_batches(), "text")
            ),
        )

    landmark_features = np.vstack(list(iter_features(sample[:landmarks])))
    slots = np.flatnonzero(landmark_features.any(axis=0))
    landmark_matrix = np.ascontiguousarray(landmark_features[:, slots].T)
    kernel = _Kernel(slots, landmark_matrix)
    kernel_matrix = np.vstack([kernel(features) for features in iter_features(sample)])

    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix[: len(landmark_features)])
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    projected = kernel_matrix @ whitening
    languages, label_idx = np.unique(sample["label"].to_numpy(), return_inverse=True)
    targets = np.eye(len(languages))[label_idx]
    coefficients = np.linalg.solve(
        projected.T @ projected + RIDGE_PENALTY * np.eye(projected.shape[1]),
        projected.T @ targets,
    )
    return LanguageModel(
        languages.tolist(), slots, landmark_matrix, whitening @ coefficients
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from each row's full ``text``, and its confidence ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties
    resolve to the first language in sort order. Rows are scored independently, so duplicates get the same result.
    """
    kernel = _Kernel(model.slots, model.landmarks)
    labels = np.array(model.languages, object)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        strings = Texts.of(texts).strings()
        valid_rows = [
            row for row, string in enumerate(strings) if any(map(str.isalpha, string))
        ]
        if valid_rows and len(labels):
            logits = (
                kernel(presence([strings[row] for row in valid_rows])) @ model.weights
            )
            exp_logits = np.exp(
                INVERSE_TEMPERATURE * (logits - logits.max(axis=1, keepdims=True))
            )
            predictions[valid_rows], scores[valid_rows] = labels[
                logits.argmax(axis=1)
            ], 1 / exp_logits.sum(axis=1)
        return [predictions, scores.round(9)]

    return annotate(
        docs,
        [col("text").cast("string")],
        predict,
        "lang_pred string, score double",
        keep,
        CHUNK_BYTES,
    )


def presence(strings: list[str]) -> np.ndarray:
    """Return a boolean presence matrix of hashed, lowercased character n-grams, with one row per text."""
    # Space padding marks text boundaries and prevents n-grams from spanning two texts.
    padding = " " * (MAX_GRAM - 1)
    joined = padding.join(["", *strings, ""])
    offsets = counts_to_offsets([len(padding) + len(string) for string in strings])
    features = np.zeros(len(strings) << SLOT_BITS, bool)
    for start in range(0, offsets[-1], BLOCK_CHARACTERS):
        codes = Characters.of(
            [joined[start : start + BLOCK_CHARACTERS + len(padding)]]
        ).codes
        row_offsets = owners(offsets.clip(start, start + BLOCK_CHARACTERS)) << SLOT_BITS
        hashes = np.zeros(len(row_offsets), np.uint64)
        for step in range(MAX_GRAM):
            hashes += codes[step : step + len(row_offsets)]
            hashes *= np.uint64(HASH_BASE)
            features[row_offsets + (hashes >> (64 - SLOT_BITS)).view(np.int64)] = True
    return features.reshape(len(strings), -1)


class _Kernel:
    """The normalised n-gram presence kernel between input texts and the landmarks."""

    def __init__(self, slots: np.ndarray, landmarks: np.ndarray):
        self._slots = slots
        self._landmarks = landmarks
        self._sizes = landmarks.sum(axis=0)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Landmarks are serialized as booleans and cast on first use. N-gram counts are exact in float32.
        self._landmarks = self._landmarks.astype(np.float32, copy=False)
        shared_counts = (
            features.take(self._slots, axis=1).astype(np.float32) @ self._landmarks
        )
        return shared_counts / np.sqrt(
            np.outer(list(map(np.count_nonzero, features)), self._sizes)
        )
