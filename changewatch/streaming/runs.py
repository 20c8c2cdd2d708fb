"""Streaming version of the monitor. A run may span any number of files and micro-batches.

Each micro-batch is processed as a delivery (see :mod:`changewatch.plans.deliveries`), so both jobs
produce the same snapshot, history and reports as the batch monitor. While a run is incomplete,
its snapshot reflects the checks received so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.plans.deliveries import apply_observations, apply_pages
from changewatch.sources.store import Store
from changewatch.streaming.sinks import start_foreach_batch


def start_observations_stream(
    store: Store,
    observations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the store from a stream of completed checks."""
    return start_foreach_batch(
        observations,
        store,
        "observations",
        lambda batch: apply_observations(store, batch, rules),
        interval,
    )


def start_pages_stream(
    store: Store,
    responses: DataFrame,
    read_watchlist: Callable[[], DataFrame],
    read_calendar: Callable[[], DataFrame],
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the store from a stream of captured pages.

    The watchlist and calendar are reloaded for each batch, as both can change while the query runs.
    """
    return start_foreach_batch(
        responses,
        store,
        "pages",
        lambda batch: apply_pages(
            store, batch, read_watchlist(), read_calendar(), rules
        ),
        interval,
    )
