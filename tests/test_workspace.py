from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketweave.sources.folders import ScratchFolder
from basketweave.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    snapshot,
)


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder in path for path in files)


def test_cluster_requires_configured_shared_folder():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_snapshot_collects_metrics_on_write(spark):
    result = snapshot(spark.range(5), top=F.max("id"))
    assert (result.rows, result.measures, result.frame.count()) == (5, {"top": 4}, 5)


def test_only_small_snapshots_qualify_for_broadcast(cramped):
    assert snapshot(cramped.range(3)).is_small()
    assert not snapshot(cramped.range(4)).is_small()


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer_snapshot = snapshot(spark.range(1))
    with scratch_scope():
        inner_snapshot = snapshot(spark.range(1))
    assert outer_snapshot.folder.exists() and not inner_snapshot.folder.exists()


def test_scratch_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))
