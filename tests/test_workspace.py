"""Workspaces live under the session's checkpoint folder."""

from lexistream.sources import workspace


def test_workspace_is_under_the_checkpoint_root(spark):
    root = workspace.checkpoint_root(spark)
    assert workspace.new_workspace(spark, "job").startswith(f"{root}/lexistream/job/")


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[2]"
    applicationId = "app-test"

    def __init__(self):
        self.dirs = []

    def getCheckpointDir(self):
        return self.dirs[-1] if self.dirs else None

    def setCheckpointDir(self, d):
        self.dirs.append(d)


class _Session:
    def __init__(self, master="local[2]", app="app-local"):
        self.conf = _Conf()
        self.sparkContext = _Context()
        self.sparkContext.master = master
        self.sparkContext.applicationId = app


def test_local_session_without_the_setting_gets_a_private_folder():
    s = _Session()
    root = workspace.checkpoint_root(s)
    assert s.sparkContext.dirs == [root]
    assert workspace.checkpoint_root(s) == root


def test_cluster_session_without_the_setting_is_an_error():
    import pytest

    with pytest.raises(RuntimeError):
        workspace.checkpoint_root(_Session(master="yarn", app="app-cluster"))
