from pathlib import Path
from types import SimpleNamespace

import pytest
from muster.workspace import get_shared_dir


def make_fake_session(master: str, conf: dict[str, str], checkpoint_dirs: list[str]):
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    spark = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert get_shared_dir(spark) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared"
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}, []))
