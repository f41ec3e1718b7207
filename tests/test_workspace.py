from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tillroll import workspace


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir_without_overriding_it():
    spark = make_session("yarn", "hdfs:///shared/")
    assert workspace.new_folder_path(spark, "ratings").startswith(
        "hdfs:///shared/tillroll-"
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session("yarn", None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            urlparse(
                workspace.materialize(spark.range(3), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_file = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *workspace.run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
