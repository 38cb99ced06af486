"""Tests for resolving checkpoint and temporary output paths."""

from types import SimpleNamespace

import pytest

from postingmill.workspace import (
    SHARED_FOLDER_SETTING,
    new_temp_path,
    get_shared_folder,
)


def make_mock_session(master: str, conf: dict[str, str]):
    """Create a mock SparkSession, since the tests cannot start a cluster."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_checkpoints_and_outputs_use_configured_shared_folder():
    spark = make_mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path = new_temp_path(spark, "job")
    second_path = new_temp_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/postingmill/job-"
    )
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_only_local_session_falls_back_to_temp_folder():
    local_spark = make_mock_session("local[2]", {})
    assert (
        get_shared_folder(local_spark)
        == get_shared_folder(local_spark)
        == local_spark.sparkContext.getCheckpointDir()
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_mock_session("yarn", {}))
