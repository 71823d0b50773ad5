"""Tests for resolving the scratch directory."""

from types import SimpleNamespace

import pytest

from lakeveil.errors import SettingsError
from lakeveil.storage import get_scratch_root


def session(master, conf):
    """Return a SparkSession stub with only the attributes that get_scratch_root uses."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_scratch_root(session(master, {}))


def test_local_session_reuses_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]", {})
    assert (
        get_scratch_root(local_session)
        == get_scratch_root(local_session)
        == str(next(tmp_path.iterdir()))
    )
