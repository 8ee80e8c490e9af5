"""Tests for scratch and output locations, scratch table cleanup, and concurrent actions."""

from __future__ import annotations

from unittest import mock

import pytest

from starloom.session import (
    CHECKPOINT_DIR_KEY,
    materialized,
    resolve_output_folder,
    run_concurrently,
    scratch_table,
    get_shared_folder,
)


@pytest.fixture
def named_folder(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            str(tmp_path) if key == CHECKPOINT_DIR_KEY else original_get(key)
        ),
    )
    return tmp_path


def mock_session_without_checkpoint_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_tables_and_outputs_use_configured_checkpoint_dir(spark, named_folder):
    assert all(
        str(named_folder) in file for file in materialized(spark.range(3)).inputFiles()
    )
    assert resolve_output_folder(spark, None).startswith(str(named_folder))


def test_scratch_table_is_cleaned_up_on_error(spark, named_folder):
    (named_folder / "foreign").mkdir()
    with pytest.raises(ZeroDivisionError), scratch_table(spark.range(3)) as df:
        assert df.count() == 3
        raise ZeroDivisionError
    assert [path.name for path in named_folder.iterdir()] == ["foreign"]


def test_only_local_session_falls_back_to_temp_dir():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
