"""Render changes as HTML digests and write them to the outbox for a mail relay to send.

All alerting jobs go through :func:`publish_new_alerts`, so they share one log of published alerts.
The outbox is append-only, and each digest has a unique (run, digest number) key.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.operators.alerts import (
    ALERTS_PER_DIGEST,
    alert_rows,
    filter_unsent_alerts,
    published_alerts,
    render_digests,
    with_digest_numbers,
)
from changewatch.operators.runs import get_run_numbers
from changewatch.plans.concurrency import run_concurrently
from changewatch.plans.ingest import quarantine_lines
from changewatch.plans.monitor import MonitorInputs, run_monitor
from changewatch.sources.inputs import read_snapshot
from changewatch.sources.store import Store


def publish_new_alerts(
    store: Store, alerts: DataFrame, delivery_no: int | None = None
) -> DataFrame:
    """Write previously unpublished alerts to new digests, and return those alerts.

    Each alert links to the monograph file if the run found one, otherwise to the product page. The
    alert log is written first, tagged with ``delivery_no``, and digests are rendered from it. If
    the job fails between the two writes, the next call adds only the missing digests.
    """
    logged_digests = store.alerts.note()
    new_alerts = filter_unsent_alerts(alerts, store.alerts.read())
    linked_alerts = new_alerts.join(
        store.document_links.read(), ["run_seq", "drug_code"], "left"
    ).select(
        *schemas.ALERTS.names,
        coalesce("document_link", "dpd_url").alias("link"),
        lit(delivery_no).cast("int").alias("delivery_no"),
    )
    numbered_alerts = with_digest_numbers(
        linked_alerts, after=_last_digest_number(logged_digests)
    )
    last_digests = logged_digests | {
        str(run): logged_digests.get(str(run), 0)
        + math.ceil(n_alerts / ALERTS_PER_DIGEST)
        for run, n_alerts in numbered_alerts.groupBy("run_seq").count().collect()
    }
    if last_digests != logged_digests:
        store.alerts.add(numbered_alerts, note=last_digests)

    published_digests = store.digests.note()
    if runs := [
        int(run)
        for run, last in last_digests.items()
        if last > published_digests.get(run, 0)
    ]:
        pending_alerts = store.alerts.read(runs).filter(
            col("digest_no") > _last_digest_number(published_digests)
        )
        store.digests.add(render_digests(pending_alerts), runs, last_digests)
    return numbered_alerts


def alert_from_snapshot(store: Store, snapshot_path: str, run_seq: int) -> DataFrame:
    """Alert on the flagged rows of a run's published CSV files, and return all those alerts."""
    snapshot = read_snapshot(store.spark, snapshot_path)
    alerts = alert_rows(snapshot.withColumn("run_seq", lit(run_seq).cast("bigint")))
    publish_new_alerts(store, alerts)
    return alerts


def alert_on_backlog(store: Store, delivery_no: int | None = None) -> DataFrame:
    """Publish and return alerts for changes in the history that have not been alerted on yet.

    The snapshot only contains the latest run, so use this after a catch-up, a streaming job or a
    repair.
    """
    changes = store.applied_history.read().select(*schemas.ALERTS.names)
    return publish_new_alerts(store, changes, delivery_no)


def alert_from_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Alert on the latest run in the raw snapshot lines, and quarantine its invalid lines."""
    runs = get_run_numbers(lines)[-1:]
    latest_lines = lines.filter(col("run_seq").isin(runs))
    alerts = published_alerts(latest_lines)
    run_concurrently(
        store.spark,
        lambda: quarantine_lines(store, latest_lines, runs),
        lambda: publish_new_alerts(store, alerts),
    )
    return alerts


def monitor_and_alert(
    spark: SparkSession,
    inputs: MonitorInputs,
    store_path: str,
    run: Run,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Execute a monitor run, then alert using only the files it published."""
    store = run_monitor(spark, inputs, store_path, run, rules).store
    return alert_from_snapshot(
        store, store.snapshot.address, max(store.snapshot.runs())
    )


def _last_digest_number(last_digest_by_run: dict[str, int]) -> Column:
    """Look up the last digest number for each row's run in table metadata, defaulting to 0."""
    digest_numbers = from_json(lit(json.dumps(last_digest_by_run)), "map<string, int>")
    return coalesce(
        try_element_at(digest_numbers, col("run_seq").cast("string")), lit(0)
    )
