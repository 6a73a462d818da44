"""Test that intermediate results are written to the shared folder and cleanup only removes library-owned files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from vouchguard.workspace import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    scratch,
    get_shared_folder,
    store,
    temporary_stages,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_local_session_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    folder = get_shared_folder(session)
    assert folder.startswith(tmp_path.as_uri())
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_temporary_stages_removes_only_files_created_in_context(spark):
    before_df = store(spark.range(10))
    with temporary_stages(spark):
        (temp_files,) = run_concurrently(spark, [lambda: input_files(store(before_df))])
        assert all(file.exists() for file in temp_files)
    after_df = store(before_df)
    assert not any(file.exists() for file in temp_files)
    assert before_df.count() == after_df.count() == 10


def test_scratch_cleanup_preserves_stored_results(spark):
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(10))
        scratch_files = input_files(scratch_df)
        result_df = store(scratch_df)
    assert not any(file.exists() for file in scratch_files)
    assert result_df.count() == 10
    assert all(
        file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
        for file in scratch_files + input_files(result_df)
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(12)]
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
