from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.token_files import count_tokens, list_token_files, write_token_files
from tests.llm.support import (
    sorted_rows,
    make_documents,
    random_text,
    with_conflicting_columns,
)

END_TOKEN_ID = 0x0101


def reference_document_spans(file_name: str, token_ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(token_ids):
        if token == END_TOKEN_ID:
            spans.append((file_name, len(spans), start, position - start, True))
            start = position + 1
    return spans + [(file_name, len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 64), ("<u2", 1 << 20)]
)
def test_blockwise_counts_match_sequential_scan(spark, tmp_path, dtype, block_tokens):
    tokens_by_file = {
        # Adjacent 0x0100 and 0x0001 tokens contain the separator's bytes across a token boundary.
        "mixed": random.Random(1).choices(
            [END_TOKEN_ID, 0x0100, 0x0001, 9], [1, 4, 4, 4], k=300
        ),
        "long docs": [5] * 200 + [END_TOKEN_ID] + [6] * 130 + [END_TOKEN_ID],
        "no_separator": [7] * 20,
        "only_separators": [END_TOKEN_ID] * 15,
        "empty": [],
    }
    for name, ids in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\1" * (name == "mixed")
        )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = with_conflicting_columns(
        files_df.union(files_df).union(spark.sql("SELECT NULL, NULL"))
    )
    counts = count_tokens(files_df, END_TOKEN_ID, dtype, block_tokens).collect()
    actual = [(file.rpartition("/")[2], *rest) for file, *rest in counts]
    assert sorted_rows(actual) == sorted_rows(
        row
        for name, ids in tokens_by_file.items()
        for row in reference_document_spans(name, ids)
    )


def test_written_documents_read_back_with_expected_token_counts(
    spark, tmp_path, vocabulary, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, random_text(random.Random(2), 5000)),
    ]
    docs_df = make_documents(spark, [*rows, (4, "<|endoftext|>")]).repartition(2)
    locations_df = write_token_files(docs_df, vocabulary, 50256, f"file:{tmp_path}")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), 50256, block_tokens=1000
    )
    actual = (
        counts_df.join(locations_df, ["file", "doc_no"], "full")
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        [
            (4, 7),
            *((doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows),
        ]
    )


def test_no_files(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), END_TOKEN_ID).count() == 0
    )
