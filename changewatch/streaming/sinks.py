"""Helpers for starting checkpointed, restartable streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changewatch.sources.store import Store

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_missing_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the stateful streaming defaults that are not already set on the session."""
    # State grows with the number of codes and has no TTL, so it must stay off-heap. Changelog
    # checkpointing stays off: with it, Spark 4.1.2 can fail to reload a retried task's state.
    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if spark.sparkContext.master.startswith("local"):
        # Streaming does not coalesce small partitions; 200 state stores are slow on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def start_stream(
    writer: DataStreamWriter, store: Store, job_name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from the job's checkpoint in the store.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", store.stream_checkpoint(job_name)
    ).trigger(**trigger)
    # A query copies the session config on start, so it is safe to restore the config afterwards.
    temp_settings = _get_missing_state_settings(store.spark)
    try:
        for key, value in temp_settings.items():
            store.spark.conf.set(key, value)
        return writer.start()
    finally:
        for key in temp_settings:
            store.spark.conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``process_batch`` must be idempotent, because Spark replays a micro-batch that was
    interrupted.
    """
    writer = df.writeStream.outputMode(output_mode)
    writer = writer.foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
    return start_stream(writer, store, job_name, interval)
