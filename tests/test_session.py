"""Where jobs keep their own files: the session's checkpoint folder, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from ledgerline.session import checkpoint_root, fresh_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf=None, current=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self._dir = current

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(_Context("yarn")))


def test_configured_folder_is_used_on_a_cluster():
    ctx = _Context("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_root(_Session(ctx)) == "hdfs://shared/ckpt"


def test_fresh_folders_are_new_and_under_the_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
