"""Streaming job that writes each published alert to the outbox exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewatch import schemas
from changewatch.operators.runs import get_run_numbers
from changewatch.operators.snapshots import get_flagged_lines
from changewatch.plans.concurrency import run_concurrently
from changewatch.plans.ingest import quarantine_lines
from changewatch.sources.store import Store
from changewatch.streaming.sinks import start_foreach_batch


def append_new_alerts(store: Store, lines: DataFrame) -> None:
    """Append alerts that have a date and a link and are not already in the outbox."""
    runs = get_run_numbers(lines)
    columns = schemas.ALERTS.names
    alerts = get_flagged_lines(lines).select(*columns).dropna().distinct()
    run_concurrently(
        store.spark,
        lambda: quarantine_lines(store, lines, runs),
        lambda: store.alerts.add_new(alerts, columns, runs),
    )


def start_snapshots_stream(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Populate the outbox from a stream of snapshot lines, which may arrive out of order.

    Alerts are deduplicated against the outbox itself, so a rerun cannot drop or duplicate an
    alert, and the query needs no streaming state.
    """
    return start_foreach_batch(
        lines, store, "alerts", lambda batch: append_new_alerts(store, batch), interval
    )
