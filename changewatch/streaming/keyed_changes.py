"""Change feed built from a stream of observations, with each code's latest date in a state table.

State is never evicted, since a returning code would be mistaken for a new one. A table suits this
better than the streaming state store: each micro-batch uses built-in operators to compare against
the rows for its codes, writes only those rows, and is not tied to the query's initial partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from changewatch.operators.changes import initial_state
from changewatch.plans.current import build_upsert_rows, bootstrap_from_history
from changewatch.sources.scratch import temporarily
from changewatch.sources.store import Store
from changewatch.streaming.sinks import start_foreach_batch


def emit_changes(store: Store, observations: DataFrame) -> None:
    """Append a batch's changes to the feed, then upsert its dates into the state table.

    Rows at or before their code's last processed run are ignored, so replaying a completed batch
    is idempotent. Each feed commit records the state version it was computed against, so retrying
    a batch that failed between the two writes does not append duplicates.
    """
    state = store.followed_state
    commit_metadata = {"state": state.version()}
    with temporarily(
        build_upsert_rows(state, observations), "followed-codes"
    ) as merged:
        if store.change_feed.note() != commit_metadata:
            changes = merged.select("drug_code", inline("changes"))
            store.change_feed.add(changes, note=commit_metadata)
        state.upsert(merged)


def start_changes_stream(
    store: Store,
    observations: DataFrame,
    previous_dates: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a history row to the store's change feed, exactly once, whenever a date changes.

    On first start, state is bootstrapped from the store's full history and processing resumes after
    the last applied run, unless ``previous_dates`` supplies the last known dates.
    """
    state = store.followed_state
    if not state.exists():
        if previous_dates is None:
            bootstrap_from_history(store, state, sorted(store.applied_history.runs()))
        else:
            state.replace(initial_state(previous_dates))
    return start_foreach_batch(
        observations,
        store,
        "change-feed",
        lambda batch: emit_changes(store, batch),
        interval,
    )


def read_changes(store: Store) -> DataFrame:
    """Read the change feed rows committed by :func:`start_changes_stream`."""
    return store.change_feed.read()
