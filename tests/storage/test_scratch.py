"""Tests for writing intermediate results to the cluster's shared scratch folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from guildhall.storage.scratch import (
    SHARED_FOLDER_SETTING,
    intermediates,
    materialize,
    get_shared_folder,
    shuffles_freed_early,
)


def mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_uses_configured_shared_folder():
    session = mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session(master, {}))


def test_failure_cleans_up_intermediates_and_keeps_materialized_data(spark):
    with pytest.raises(KeyError), shuffles_freed_early(spark), intermediates(
        spark
    ) as write_intermediate:
        intermediate_df = write_intermediate(
            spark.range(6).selectExpr("id % 3 AS key").distinct()
        )
        materialized_df = materialize(intermediate_df, "lasting")
        raise KeyError
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert materialized_df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
