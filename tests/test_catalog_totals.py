"""Tests for control totals queried through a table's published catalog name."""

from __future__ import annotations

import pytest

from starloom.loads.runs import _table_totals_sql
from starloom.sources.tables import Table
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "ids",
    [[], [None], [*range(-130, 130), 63, 63, -1, None, 2**32, 2**63 - 1, -(2**63)]],
)
def test_distinct_id_count_is_exact_without_shuffling_by_id(spark, capsys, ids):
    ids_df = spark.createDataFrame([(value,) for value in ids], "id long")
    ids_df.createOrReplaceGlobalTempView("IDS")
    totals_df = spark.sql(
        _table_totals_sql("global_temp", Table(spark, "IDS", ids_df.schema))
    )
    totals_df.explain()
    assert "hashpartitioning(id#" not in capsys.readouterr().out
    assert collect_tuples(totals_df) == [
        ("global_temp", "IDS", len(ids), len(set(ids) - {None}), None, None)
    ]
