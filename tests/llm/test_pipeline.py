from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starloom.sources.tables import read_published
from tests.llm.support import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdefghijkl", "bb": "mnopqrstuvwx", "cc": "αβγδεζηθικλμ"}


@pytest.fixture
def item(spark, tmp_path) -> str:
    text = random_text(random.Random(0), 30, ALPHABETS["aa"])
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return text


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, tokenizer, item):
    rng = random.Random(1)
    langs = dict(enumerate(list(ALPHABETS) * 10))
    clean_texts = {
        doc_id: random_text(rng, 300, ALPHABETS[lang]) for doc_id, lang in langs.items()
    }
    unique_texts = [random_text(rng, 200, ALPHABETS["aa"]) for _ in range(3)]
    injected_texts = {
        100: None,
        101: "12 34 !!",
        102: random_text(rng, 100, "абвгдежзик"),
        103: clean_texts[0],
        104: clean_texts[1].upper(),
        105: f"{unique_texts[0]}|{clean_texts[3][:400]}",
        106: clean_texts[6][200:500],
        107: f"{unique_texts[1]} {item}",
        None: unique_texts[2],
    }
    rows = [
        (i, text, langs.get(i), None, len(text or ""))
        for i, text in [*clean_texts.items(), *injected_texts.items()]
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    tokenized_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    remaining_ids = {*clean_texts, *injected_texts}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {103, 104}, {106}, {107}]
    ):
        stage_df = read_published(spark, str(tmp_path / "out"), name)
        remaining_ids -= removed_ids
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids

    expected = {**clean_texts, 105: f"{unique_texts[0]}|", None: unique_texts[2]}
    assert len(tokenized_rows) == len(expected)
    for row in tokenized_rows:
        text = expected[row.doc_id]
        assert (row.token_ids, row.n_chars, row.round_trip_ok) == (
            tokenizer.encode(text).ids,
            len(text),
            True,
        )
        assert row.score == row.kept == "mine"


def test_empty_corpus(spark, tmp_path, item):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [2, 2, 5, 5, 5])),
)
def test_every_stage_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, item, stage, rows_left
):
    rows = [
        (None,) * 5,
        (1, None, None, "a", 0),
        (2, "", None, None, 0),
        *[(3, "word", None, "a", None)] * 2,
    ]
    assert (
        stage(
            spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), str(tmp_path)
        ).count()
        == rows_left
    )
