"""Apply deliveries of observations or pages, which may contain any subset of rows from any runs.

Each delivery is reduced to one small row per code and run, and then persisted. When a run receives
new rows, it and all later runs are reprocessed from their persisted rows. The history, snapshot and
reports are therefore the same however rows are split across deliveries, and applying a delivery is
idempotent.

Reprocessing needs the persisted rows of every affected run. Rows for a run applied by another job,
or for an earlier run, are quarantined instead; that job picks them up when it is rerun.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.pages import extract_first_document_link
from changewatch.operators.checks import to_checks, join_outcomes, dedupe_observations
from changewatch.operators.outcomes import merge_outcomes, resolve_attempts
from changewatch.operators.runs import (
    get_captured_runs,
    filter_by_runs,
    get_observed_runs,
    get_run_numbers,
    get_scheduled_runs,
)
from changewatch.operators.watchlist import clean_codes, with_page_code
from changewatch.plans.monitor import apply_checks
from changewatch.sources.store import Store
from changewatch.sources.tables import StagedWrite, Table

_log = logging.getLogger(__name__)


def apply_observations(
    store: Store, observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Persist and apply a delivery of completed checks."""
    checks, _ = _persist_delivery(
        store,
        dedupe_observations(observations),
        get_run_numbers(clean_codes(observations)),
        store.received_checks,
        store.late_checks,
        merge=dedupe_observations,
    )
    if checks is not None:
        apply_checks(store, checks, get_observed_runs(checks), rules, codes=checks)


def apply_pages(
    store: Store,
    responses: DataFrame,
    watchlist: DataFrame,
    calendar: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Persist and apply a delivery of responses, ignoring runs that are not in the calendar."""
    scheduled_runs = get_scheduled_runs(calendar)
    link = extract_first_document_link(col("body"))
    resolved = resolve_attempts(
        filter_by_runs(responses, scheduled_runs), rules, document_link=link
    )
    received_table = store.received_outcomes
    # Every action on a micro-batch reads all its columns, so reduce the bodies once, up front.
    with received_table.draft(resolved) as staged:
        run_numbers = [run.run_seq for run in get_captured_runs(staged.rows, calendar)]
        outcomes, pending_runs = _persist_delivery(
            store,
            staged.rows,
            run_numbers,
            received_table,
            store.late_outcomes,
            merge_outcomes,
            staged,
        )
    if outcomes is not None:
        runs = sorted(run for run in scheduled_runs if run.run_seq in pending_runs)
        joined = join_outcomes(watchlist, with_page_code(outcomes, rules), runs)
        apply_checks(store, to_checks(joined, rules, ["document_link"]), runs, rules)


def _persist_delivery(
    store: Store,
    delivery: DataFrame,
    runs: Sequence[int],
    received_table: Table,
    quarantine: Table,
    merge: Callable[[DataFrame], DataFrame],
    staged: StagedWrite | None = None,
) -> tuple[DataFrame | None, set[int]]:
    """Persist a delivery's rows for these runs, and return all rows and runs that need applying.

    A ``staged`` write containing exactly these rows is committed as is, unless some are late.
    """
    stored_runs = received_table.runs()
    watermark = max(store.applied_history.runs() - stored_runs, default=-math.inf)
    if late_runs := [run for run in runs if run <= watermark]:
        _log.warning(
            "runs %s go to %s, as another job applied %s",
            late_runs,
            quarantine.path,
            watermark,
        )
        quarantine.add(delivery.filter(col("run_seq").isin(late_runs)), late_runs)
    if not (runs := [run for run in runs if run > watermark]):
        return None, set()
    if staged and not late_runs:
        received_table.add_draft(staged, runs)
    else:
        received_table.add(delivery.filter(col("run_seq").isin(runs)), runs)
    first_run = min(runs)
    pending_rows = received_table.read_since(first_run)
    pending_runs = {r for r in stored_runs.union(runs) if r >= first_run}
    return (
        pending_rows if stored_runs.isdisjoint(runs) else merge(pending_rows)
    ), pending_runs
