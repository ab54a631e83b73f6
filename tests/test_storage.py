from pathlib import Path

import pytest

from jobloom import storage
from jobloom.errors import ConfigurationError
from jobloom.sources.database import Database
from tests.support import to_sorted_tuples


def test_materialize_checkpoints_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = storage.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert to_sorted_tuples(df) == [(0,), (1,), (2,)]
    assert Path(storage.new_shared_dir(spark, "trial")).parent == checkpoint_dir


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.made.up.setting")
    with pytest.raises(ConfigurationError, match="all executors share"):
        storage.materialize(spark.range(3))
    with pytest.raises(ConfigurationError, match="embedded"):
        Database.embedded(spark)
