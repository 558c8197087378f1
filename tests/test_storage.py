"""Tests for metadata files, scratch storage and model versioning."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlens.errors import SourceError
from orderlens.storage.files import read_metadata, write_record
from orderlens.storage.scratch import Workspace, checkpoint, get_scratch_root
from orderlens.storage.versions import get_latest_version_dir, new_version


def test_read_metadata_returns_none_when_missing_cleared_or_truncated(spark, tmp_path):
    path = str(tmp_path / "record.json")
    assert read_metadata(spark, path) is None
    write_record(spark, path, {"months": ["2018-09"]})
    assert read_metadata(spark, path) == {"months": ["2018-09"]}
    write_record(spark, path, None)
    assert read_metadata(spark, path) is None
    # Simulate a truncated file left by a writer that crashed mid-write.
    (tmp_path / "cut.json").write_text('{"months": ["20')
    assert read_metadata(spark, str(tmp_path / "cut.json")) is None


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointed_df = checkpoint(spark.range(3))
    with Workspace(spark, "test") as workspace:
        assert workspace.save(checkpointed_df, "rows").count() == 3
        assert Path(workspace.path).parent == checkpoint_dir
    assert not Path(workspace.path).exists()
    assert any(checkpoint_dir.glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_latest_model_version_ignores_incomplete_saves(spark, tmp_path):
    with pytest.raises(SourceError, match="no finished model"):
        get_latest_version_dir(spark, str(tmp_path))
    for _ in range(10):
        with new_version(spark, str(tmp_path)) as complete_dir:
            Path(complete_dir).mkdir()
    with pytest.raises(InterruptedError), new_version(
        spark, str(tmp_path)
    ) as incomplete_dir:
        Path(incomplete_dir).mkdir()
        raise InterruptedError
    assert get_latest_version_dir(spark, str(tmp_path)) == complete_dir
