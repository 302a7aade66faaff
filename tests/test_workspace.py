from unittest.mock import Mock

import pytest

from ladderlog.workspace import new_scratch_path, get_shared_folder


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "store").startswith("hdfs:///shared/store-")
    assert new_scratch_path(session, "store") != new_scratch_path(session, "store")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session(master, None))
