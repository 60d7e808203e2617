"""Where jobs put their tables."""

from types import SimpleNamespace

import pytest

from transitprep.session import output_dir, shared_dir


def test_every_run_has_its_own_output_folder(spark):
    assert output_dir(spark, "job") != output_dir(spark, "job")


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
