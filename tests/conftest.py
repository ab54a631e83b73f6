import os
from functools import partial

import pytest

from jobloom.session import build_session, override_sql_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a large UTC offset and DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task so that tests can inject task failures.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def with_settings(spark):
    """Temporarily override session settings inside a `with` block."""
    return partial(override_sql_settings, spark)


@pytest.fixture
def many_partitions(with_settings):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    with with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


@pytest.fixture
def shuffled(spark, with_settings, many_partitions, monkeypatch):
    """Yield a function that sums a metric, such as `shuffleBytesWritten`, over all plans the test has checkpointed."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    def sum_metric(node, metric):
        node_metric = node.metrics().get(metric)
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (node_metric.get().value() if node_metric.isDefined() else 0) + sum(
            sum_metric(child, metric) for child in children
        )

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    with with_settings({"spark.sql.adaptive.enabled": "false"}):
        yield lambda metric: sum(sum_metric(plan, metric) for plan in plans)
