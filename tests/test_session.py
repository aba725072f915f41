"""Tests that scratch data is written to the shared folder configured on the session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from faultlens.session import (
    is_local,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)


def unconfigured_session(master: str):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_folders_and_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir, second_dir = (create_scratch_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(shared_dir)
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "k8s://https://cluster:443"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    assert not is_local(unconfigured_session(master))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session(master))


@pytest.mark.parametrize("chosen", [None, "false"])
def test_skew_join_optimization_is_forced_unless_overridden(spark, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    materialize(session.range(1))
    assert session.conf.get(conf_key) == (chosen or "true")
