import os
import uuid

import pytest

from lotlens.operators import joins
from lotlens.session import build_session
from tests.datasets import write_empty_tables, write_skewed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory):
    """The small dataset with extra nulls and skewed keys, with each table split across several files."""
    return write_skewed_tables(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory):
    """A dataset in which every table except ``network_weights`` is empty."""
    return write_empty_tables(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and shuffle partition coalescing so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(
    params=[
        "small",
        *(
            pytest.param(name, marks=pytest.mark.thorough)
            for name in ("rough", "empty")
        ),
    ]
)
def source(request):
    """Parametrize a test over the source datasets. The ``rough`` dataset also enables ``as_if_large``."""
    if request.param == "rough":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and returns the total shuffle write bytes of its stages."""
    sc = spark.sparkContext

    def measure(action) -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scala_sc.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = filter(tracker.getStageInfo, stages)
        return sum(
            scala_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
            for stage in tracked_stages
        )

    return measure
