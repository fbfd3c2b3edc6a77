"""Tests for checkpoint directory selection and workspace cleanup."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import parquet_row_counts
from tripyard.sources.database import workspace_database
from tripyard.sources.external import define_parquet_table
from tripyard.workspace import Workspace, get_checkpoint_dir


def make_stub_session(master, conf):
    """Return a mock SparkSession, since tests cannot start a cluster."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
    with pytest.raises(RuntimeError, match="spark.tripyard.jdbc.url"):
        workspace_database(make_stub_session("yarn", {}), Mock())


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    get_checkpoint_dir(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path


def test_workspace_cleanup_deletes_only_its_own_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with Workspace(spark) as workspace:
        define_parquet_table(workspace.table("external"), str(tmp_path / "theirs"))
        workspace.table("own").create(spark.range(3))
        assert parquet_row_counts(workspace.path(""))
    assert not spark.catalog.databaseExists(workspace.name) and not parquet_row_counts(
        workspace.path("")
    )
    assert parquet_row_counts(tmp_path / "theirs")
