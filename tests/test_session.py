"""The shared work folder: configured folders win, local sessions fall back, clusters must configure one.

Stand-in session objects let the test cover sessions with and without
``spark.checkpoint.dir``, whatever the machine's own Spark defaults say.
"""

from __future__ import annotations

import os

import pytest

from shopfloor.session import checkpoint_root, new_work_dir, use_local_work_dir


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master: str, app: str, values: dict):
        self.master = master
        self.applicationId = app
        self._values = values
        self.checkpoint_dirs: list[str] = []

    def getConf(self):
        return _Conf(self._values)

    def setCheckpointDir(self, folder: str) -> None:
        self.checkpoint_dirs.append(folder)


class _Session:
    def __init__(self, master: str, app: str, values: dict | None = None):
        self.conf = _Conf({})
        self.sparkContext = _Context(master, app, values or {})


def test_configured_folder_wins():
    session = _Session("yarn", "app-configured", {"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert checkpoint_root(session) == "hdfs://shared/work"
    assert use_local_work_dir(session, "/elsewhere") == "hdfs://shared/work"
    assert new_work_dir(session, "snapshots").startswith("hdfs://shared/work/snapshots/")


def test_local_session_without_setting_gets_one_folder_for_its_life():
    session = _Session("local[2]", "app-local-fallback")
    first = checkpoint_root(session)
    assert os.path.isdir(first)
    assert checkpoint_root(session) == first
    assert session.sparkContext.checkpoint_dirs == [os.path.join(first, "rdd")]


def test_local_session_takes_a_given_folder(tmp_path):
    session = _Session("local[2]", "app-local-given")
    assert use_local_work_dir(session, str(tmp_path) + "/") == str(tmp_path)
    assert checkpoint_root(session) == str(tmp_path)


def test_cluster_session_without_setting_is_refused():
    session = _Session("spark://master:7077", "app-cluster")
    with pytest.raises(RuntimeError):
        checkpoint_root(session)
    with pytest.raises(RuntimeError):
        use_local_work_dir(session, "/tmp/x")
