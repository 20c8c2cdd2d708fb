from itertools import takewhile

import pytest

from changewatch.session import build_session
from changewatch.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    scala_context = spark.sparkContext._jsc.sc()
    converters = spark._jvm.scala.jdk.javaapi

    def list_stages_newest_first():
        scala_context.listenerBus().waitUntilEmpty()
        status_store = scala_context.statusStore()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = status_store.stageList(None, False, False, no_quantiles, None)
        return converters.CollectionConverters.asJava(stages)

    def count_input_records(action):
        last_stage_id = next(
            (stage.stageId() for stage in list_stages_newest_first()), -1
        )
        action()
        new_stages = takewhile(
            lambda stage: stage.stageId() > last_stage_id, list_stages_newest_first()
        )
        return sum(stage.inputRecords() for stage in new_stages)

    return count_input_records
