"""Queries that replay the stored observations through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from changewatch import schemas
from changewatch.plans.history import read_history, seed_history
from changewatch.queries.changes import HISTORY_DELTA_SQL
from changewatch.queries.history import last_known
from changewatch.queries.steps import APPEND_HISTORY_SQL
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store
from changewatch.streaming.keyed_changes import start_changes_stream, read_changes
from changewatch.streaming.runs import start_observations_stream


def incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations into a store seeded from the change log and return its history."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    seed_history(store, dataset.change_log)
    start_observations_stream(
        store, dataset.stream("observations", schemas.OBSERVATIONS)
    ).awaitTermination()
    return read_history(store)


INCREMENTAL_RUNS_SQL = APPEND_HISTORY_SQL


def stateful_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stateful change detection on the observation stream; return the emitted history rows."""
    store = Store.scratch(spark)
    observations = Dataset(spark, data_dir).stream("observations", schemas.OBSERVATIONS)
    start_changes_stream(
        store, observations, last_known(spark, data_dir)
    ).awaitTermination()
    return read_changes(store)


STATEFUL_CHANGES_SQL = HISTORY_DELTA_SQL
