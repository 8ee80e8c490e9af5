"""Test jobs on the sample corpus: exact jobs against SQL or a library, and model-based jobs on held-out rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm import jobs
from starloom.llm.__main__ import main
from starloom.sources.tables import read_published
from tests.llm.support import sorted_rows
from tests.llm.test_simhash import (
    reference_connected_components,
    reference_simhash,
    reference_near_pairs,
)
from tests.llm.test_substring_dedup import reference_substring_dedup


@pytest.fixture(scope="module")
def corpus(landings) -> str:
    return landings["medium"]


def column(source_dir: str, table: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.nearest_vectors, "embeddings"), (jobs.url_verdicts, "pages")],
)
def test_job_matches_sql_definition(spark, corpus, job, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(jobs.get_sql_definition(job))
    actual_df = job(spark, corpus)
    assert actual_df.columns == expected.columns
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected.fetchall())


def test_quality_recall_and_accuracy_on_held_out_documents(spark, corpus):
    labels = column(corpus, "labels", "quality")
    scored = jobs.quality_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in eval_pairs if label == 1]) >= 0.97
    assert np.mean([label == predicted for label, predicted in eval_pairs]) >= 0.93


def test_language_accuracy_on_held_out_documents(spark, corpus):
    labels = column(corpus, "documents", "lang")
    predictions = jobs.document_languages(spark, corpus).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_repeated_passages_match_brute_force(spark, landings):
    texts = column(landings["small"], "documents", "text")
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest())
        for row in reference_substring_dedup(list(texts.items()), 100)
    ]
    assert sorted_rows(
        jobs.repeated_passages(spark, landings["small"]).collect()
    ) == sorted_rows(expected)


def test_tokens_match_reference_tokenizer(spark, corpus, tokenizer):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = np.array(tokenizer.encode(text).ids, "<u4")
        return (
            doc_id,
            len(token_ids),
            sha256(token_ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row) for row in column(corpus, "documents", "text").items()
    ]
    assert sorted_rows(jobs.token_round_trip(spark, corpus).collect()) == sorted_rows(
        expected
    )


def test_simhash_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in column(corpus, "documents", "text").items()
    }
    components = reference_connected_components(
        set(fingerprints.values()), reference_near_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value % (1 << 64):016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted_rows(jobs.simhash_groups(spark, corpus).collect()) == sorted_rows(
        expected
    )


def test_benchmark_leaks_flags_documents_with_long_ngram_overlap(spark, corpus):
    def extract_ngrams(text: str, size: int) -> set[tuple]:
        words = "".join(
            character if character.isalnum() else " " for character in text.lower()
        ).split()
        return set(zip(*(words[shift:] for shift in range(size))))

    def find_overlapping_docs(size: int) -> set[int]:
        item_ngrams = set().union(
            *(
                extract_ngrams(item, size)
                for item in column(corpus, "benchmark", "text").values()
            )
        )
        return {
            doc_id
            for doc_id, text in column(corpus, "documents", "text").items()
            if extract_ngrams(text, size) & item_ngrams
        }

    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in jobs.benchmark_leaks(spark, corpus).collect()}
        <= find_overlapping_docs(5)
    )


def test_cli_prints_and_publishes_result(spark, corpus, tmp_path, capsys):
    main(["formatted_conversations", "--source", corpus, "--out", str(tmp_path)])
    assert "<|turn|>user<|says|>" in capsys.readouterr().out
    assert (
        read_published(spark, str(tmp_path), "formatted_conversations").count() == 100
    )
