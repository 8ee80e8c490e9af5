from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.llm.frames import BATCH_BYTES, BATCH_SETTING, map_batches

TEXTS, TEXT_BYTES = 200, 100_000


@pytest.fixture
def unlimited(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with the batch size limit unset, since an earlier operator may have set it."""
    spark.conf.unset(BATCH_SETTING)
    yield spark
    spark.conf.unset(BATCH_SETTING)


def batch_sizes(spark: SparkSession) -> list[int]:
    """Return the text size in bytes of each batch that a single task sends to Python."""
    texts_df = spark.range(0, TEXTS, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    counts_df = map_batches(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "texts long"
    )
    return [row.texts * TEXT_BYTES for row in counts_df.collect()]


def test_all_long_texts_are_processed_in_bounded_batches(unlimited):
    sizes = batch_sizes(unlimited)
    assert sum(sizes) == TEXTS * TEXT_BYTES
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_respects_existing_session_batch_limit(unlimited):
    unlimited.conf.set(BATCH_SETTING, 2 * BATCH_BYTES)
    assert max(batch_sizes(unlimited)) == pytest.approx(2 * BATCH_BYTES, abs=TEXT_BYTES)
