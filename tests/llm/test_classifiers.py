"""Tests for the quality and language classifiers and for training data sampling."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.language import fit_language_model, identify_languages, presence
from starloom.llm.quality import (
    Features,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from starloom.llm.sampling import sample_training_data
from tests.llm.support import make_documents, random_text, with_conflicting_columns

LABELS = "doc_id long, quality int"
TAUGHT = "text string, lang string"
ALPHABETS = {"el": "αβγδεζηθικλμ", "la": "abcdefghijkl", "lb": "ghijklmnopqr"}


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = QualityModel(
        (), np.zeros(0), np.ones(0), 0.25, rng.normal(size=30), rng.normal(size=(30, 4))
    )
    rows = [
        (rng.choice(30, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 12)
    ]

    def compute_pairwise_score(indices, values) -> float:
        pairs = combinations(model.factors[indices] * values[:, None], 2)
        return (
            model.bias + model.weights[indices] @ values + sum(a @ b for a, b in pairs)
        )

    features = Features(*map(np.concatenate, zip(*rows)), np.array([1, 2, 12]))
    assert model.evaluate(features)[0] == pytest.approx(
        [compute_pairwise_score(*row) for row in rows]
    )


def test_quality_model_learns_nonlinear_word_metadata_interaction(spark):
    rng = random.Random(2)
    cases = [
        (doc_id, rng.choice(["sale", "study"]), rng.choice(["shop", "journal"]))
        for doc_id in range(500)
    ]
    rows = [
        (doc_id, f"{word} {word} {random_text(rng, 2)}", site)
        for doc_id, word, site in cases
    ]
    true_labels = {
        doc_id: int((word == "sale") == (site == "shop"))
        for doc_id, word, site in cases
    }
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, site string")
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(list(true_labels.items())[:400], LABELS),
        ["site"],
    )
    held_out = score_quality(docs_df.filter("doc_id >= 400"), model).collect()
    assert (
        np.mean([(row.score > 0.5) == true_labels[row.doc_id] for row in held_out])
        >= 0.95
    )


def test_quality_model_handles_edge_case_rows(spark):
    rng = random.Random(3)
    rows = [
        (1, None),
        (2, ""),
        (3, "!!"),
        (3, "!!"),
        (None, "no id"),
        (4, random_text(rng, 80_000)),
        (5, random_text(rng, 50)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "length(text) AS n_chars"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 1), (99, 1)], LABELS
    )
    scored = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, with_conflicting_columns(labels_df), ["n_chars", "a.b"]
        ),
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored)
    assert scored[0].score < scored[2].score == scored[3].score < scored[6].score

    untrained_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert (
        score_quality(
            docs_df.limit(0), fit_quality_model(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )


def test_presence_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"  {text.lower()}  "
        return {
            padded[start : start + size]
            for start in range(len(padded) - 2)
            for size in (1, 2, 3)
        }

    texts = ["Banana bandana", "ÁNANAS", "x"]
    presence_matrix = presence(texts).astype(int)
    assert (presence_matrix @ presence_matrix.T).tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_identifies_languages_despite_class_imbalance(spark):
    rng = random.Random(4)

    def generate_examples(counts: dict[str, int]) -> list[tuple]:
        return [
            (random_text(rng, rng.randint(5, 60), ALPHABETS[lang]), lang)
            for lang in counts
            for _ in range(counts[lang])
        ]

    training_rows = [
        *generate_examples({"la": 600, "lb": 60, "el": 5}),
        (None, "la"),
        ("123", "xx"),
        ("abc", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(training_rows, TAUGHT), landmarks=30, max_examples=100
    )
    assert model.languages == sorted(ALPHABETS)

    edge_cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        (random_text(rng, 60_000, ALPHABETS["lb"]).upper(), "lb"),
    ]
    docs_df = spark.createDataFrame(
        [*generate_examples(dict.fromkeys(ALPHABETS, 20)), *edge_cases, *edge_cases],
        TAUGHT,
    )
    for row in identify_languages(with_conflicting_columns(docs_df), model).collect():
        assert row.lang_pred == row.lang
        assert row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
    unseen_language_df = make_documents(
        spark, [(1, random_text(rng, 80, "абвгдежзик"))]
    )
    assert identify_languages(unseen_language_df, model).first().score < 0.5


def test_language_is_undetermined_without_training_data(spark):
    empty_df = spark.createDataFrame([], TAUGHT)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert identify_languages(
        make_documents(spark, [(1, "word")]), model, []
    ).first() == ("und", 0)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    rows = (
        [(random_text(rng, 10), i % 2) for i in range(200)]
        + [("copied", 0)] * 300
        + [("x" * 500, 1)]
    )
    examples_df = spark.createDataFrame(rows, "text string, label int")
    assert len(sample_training_data(examples_df, 1000, 1 << 20)) == 202
    assert len(sample_training_data(examples_df, 30, 1 << 20)) == 30
    capped_sample = sample_training_data(examples_df, 1000, 2000, per_label=50)
    assert (
        1800
        < sum(len(text.encode()) for text in capped_sample["text"].to_pylist())
        <= 2000
    )
    assert capped_sample.equals(
        sample_training_data(examples_df.repartition(5), 1000, 2000, per_label=50)
    )
