"""Tests that intermediate results use a directory shared by all executors and the README lists every query."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from curbgrid import runtime
from curbgrid.queries import discover_queries


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({runtime.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert runtime.new_scratch_path(session).startswith("hdfs:///shared/curbgrid_")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(mock_cluster_session({}))


def test_checkpoint_is_unaffected_by_source_overwrite(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(100).write.parquet(path)
    checkpointed_df, metrics = runtime.checkpoint_with_metrics(
        spark.read.parquet(path), total="sum(id)"
    )
    spark.range(1).write.parquet(path, mode="overwrite")
    assert (checkpointed_df.count(), metrics) == (100, {"total": 4950})


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
