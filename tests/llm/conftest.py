import pytest

from changewatch.llm.frames import BROADCAST_SETTING


@pytest.fixture(autouse=True)
def small_batches(configure):
    """Use small Arrow batches so that each task processes several, as it would on large tables."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture
def without_broadcasts(spark, as_if_large):
    """Force the code paths used when a corpus's decision tables are too large to broadcast."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
