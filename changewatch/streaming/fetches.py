"""Streaming tables built from request attempts, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.operators.fetch_reports import counted_requests, window_figures
from changewatch.operators.outcomes import newest_outcomes
from changewatch.sources.store import Store
from changewatch.streaming.sinks import start_foreach_batch


def start_outcomes_stream(
    store: Store,
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each URL's latest outcome into the store. Each batch writes only the affected URLs."""
    outcomes = newest_outcomes(responses, rules)
    return start_foreach_batch(
        outcomes,
        store,
        "outcomes",
        store.page_outcomes.upsert,
        interval,
        output_mode="update",
    )


def update_health_metrics(store: Store, requests: DataFrame) -> None:
    """Deduplicate and append new requests, then recompute metrics for the affected windows."""
    window_start = col("window_start")
    bound_exprs = F.min(window_start).cast("string"), F.max(window_start).cast("string")
    dates, *bounds = requests.select(collect_set("fetched_on"), *bound_exprs).first()
    if not dates:
        return

    def read_window_requests() -> DataFrame:
        # The range filter lets the scan skip files from other batches in the same date partitions.
        in_range = window_start.between(
            *[lit(bound).cast("timestamp_ntz") for bound in bounds]
        )
        stored = store.counted_requests.read(dates).filter(in_range)
        return stored.join(
            requests.select(window_start).distinct(), "window_start", "left_semi"
        )

    new_requests = requests.distinct().join(
        read_window_requests(), "response_id", "left_anti"
    )
    store.counted_requests.add(
        new_requests.sortWithinPartitions("fetched_on", window_start)
    )
    store.fetch_health.upsert(window_figures(read_window_requests()))


def start_health_stream(
    store: Store,
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain request counts per 15-minute window in the store.

    Duplicates must be detected however late they arrive, so no watermark could safely evict IDs
    from streaming state. The IDs are stored in a date-partitioned table instead, and each batch
    reads only the affected windows.
    """
    requests = counted_requests(responses, rules)
    return start_foreach_batch(
        requests,
        store,
        "health",
        lambda batch: update_health_metrics(store, batch),
        interval,
    )
