"""Build the snapshot, history, summary and error list from the watchlist and captured pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.functions.pages import extract_first_document_link
from changewatch.operators.changes import changed_rows, flag_changes, history_delta
from changewatch.operators.checks import check_pages
from changewatch.operators.run_reports import get_network_errors, summarize_runs
from changewatch.operators.runs import filter_by_runs
from changewatch.operators.snapshots import order_snapshot
from changewatch.plans.concurrency import run_concurrently
from changewatch.plans.current import get_previous_dates
from changewatch.plans.history import export_history, seed_history
from changewatch.sources.inputs import (
    read_change_log,
    read_responses,
    read_table,
    read_watchlist,
)
from changewatch.sources.scratch import temporarily
from changewatch.sources.store import Store

# Runs are batched into one pass over their pages. The batch size limits the work lost on failure.
RUNS_PER_PASS = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonitorInputs:
    """Input paths for the monitor.

    ``watchlist`` may list several paths; the first that exists is read. ``change_log`` is a legacy
    log used to seed a store that has no history yet. If it is not set, or its path does not exist,
    the history starts empty.
    """

    watchlist: str | Sequence[str]
    responses: str
    change_log: str | None = None
    code_column: str = "drug_code"


@dataclass(frozen=True)
class RunResult:
    """The outputs of a set of runs. Every table is read back from the store."""

    store: Store
    runs: Sequence[Run]

    @property
    def snapshot(self) -> DataFrame:
        """The published snapshot, which comes from the latest run in the store."""
        return self.store.snapshot.read()

    @property
    def changes(self) -> DataFrame:
        """The history rows that the runs added."""
        return filter_by_runs(self.store.applied_history.read(), self.runs)

    @property
    def summaries(self) -> DataFrame:
        """Per-run counts of codes that were checked, had a date, changed or had an error."""
        return filter_by_runs(self.store.summaries.read(), self.runs)

    @property
    def errors(self) -> DataFrame:
        """The code and status of each check that ended in a network error."""
        return filter_by_runs(self.store.errors.read(), self.runs)


def run_monitor(
    spark: SparkSession,
    inputs: MonitorInputs,
    store_path: str,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    export: bool = False,
) -> RunResult:
    """Execute one run. Rerunning it is idempotent, whether it previously failed or succeeded.

    If ``export`` is set, the full history is then exported as CSV.
    """
    store = Store(spark, store_path)
    watchlist, responses = prepare_inputs(store, inputs)
    result = apply_checks(
        store,
        _build_checks_with_links(watchlist, responses, [run], rules),
        [run],
        rules,
    )
    if export:
        export_history(store)
    return result


def catch_up(
    spark: SparkSession,
    inputs: MonitorInputs,
    calendar_path: str,
    store_path: str,
    rules: Rules = DEFAULT_RULES,
    runs_per_pass: int = RUNS_PER_PASS,
    before: int | None = None,
    export: bool = False,
) -> RunResult:
    """Apply the captured runs in order, starting from the first incomplete one.

    A run that has received more responses since it was caught up counts as incomplete. A late or
    repeated run changes the baseline for later runs, so those are reprocessed against the current
    watchlist. Runs from ``before`` onward are deferred. If ``export`` is set, the full history is
    then exported as CSV.
    """
    store = Store(spark, store_path)
    calendar = read_table(spark, calendar_path, schemas.RUN_CALENDAR)
    if before is not None:
        calendar = calendar.filter(col("run_seq") < before)
    watchlist, responses = prepare_inputs(store, inputs)
    captured_runs = calendar.join(
        responses.groupBy("run_seq").count(), "run_seq"
    ).collect()
    sizes = {row.run_seq: row["count"] for row in captured_runs}
    applied_sizes = store.applied_history.input_sizes()
    up_to_date_runs = store.applied_history.settled(sizes)
    n_completed = len(
        list(
            takewhile(
                lambda run: sizes[run] <= applied_sizes.get(run, sizes[run]),
                up_to_date_runs,
            )
        )
    )
    pending_runs = sorted({Run(row.run_seq, row.run_date) for row in captured_runs})[
        n_completed:
    ]
    for start in range(0, len(pending_runs), runs_per_pass):
        batch = pending_runs[start : start + runs_per_pass]
        checks = _build_checks_with_links(watchlist, responses, batch, rules)
        batch_sizes = {run.run_seq: sizes[run.run_seq] for run in batch}
        apply_checks(store, checks, batch, rules, input_sizes=batch_sizes)
    if export:
        export_history(store)
    return RunResult(store, pending_runs)


def prepare_inputs(store: Store, inputs: MonitorInputs) -> tuple[DataFrame, DataFrame]:
    """Return the watchlist and responses, and seed the store's history if it has none.

    Invalid inputs raise before anything is written.
    """
    watchlist = read_watchlist(store.spark, inputs.watchlist, inputs.code_column)
    responses = read_responses(store.spark, inputs.responses)
    has_history = store.imported_history.exists() or store.applied_history.exists()
    if inputs.change_log and not has_history:
        try:
            change_log = read_change_log(store.spark, inputs.change_log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            _log.warning(
                "there is no log at %s; the history starts empty", inputs.change_log
            )
        else:
            seed_history(store, change_log)
    return watchlist, responses


def apply_checks(
    store: Store,
    checks: DataFrame,
    runs: Sequence[Run],
    rules: Rules = DEFAULT_RULES,
    codes: DataFrame | None = None,
    input_sizes: dict[int, int] | None = None,
) -> RunResult:
    """Compare the checks of whole runs with the stored history, and write all outputs.

    The history is written last and marks the runs as complete. If the job fails before then, the
    runs are reprocessed against the same history and produce the same flags. Pass the checked
    ``codes``, if they are cheap to compute, to read only their current-state rows.
    """
    run_numbers = [run.run_seq for run in runs]
    flagged_checks = compare_with_history(store, checks, min(run_numbers), codes)
    with temporarily(flagged_checks, "snapshots") as snapshots:
        run_concurrently(
            store.spark,
            lambda: publish_snapshot(store, snapshots, max(run_numbers)),
            lambda: publish_links(store, snapshots, run_numbers),
            lambda: store.summaries.write_runs(
                summarize_runs(snapshots, runs, rules), run_numbers
            ),
            lambda: report_errors(store, snapshots, run_numbers, rules),
        )
        store.applied_history.write_runs(
            history_delta(snapshots), run_numbers, input_sizes
        )
    return RunResult(store, runs)


def compare_with_history(
    store: Store, checks: DataFrame, first_run: int, codes: DataFrame | None = None
) -> DataFrame:
    """Flag changes by comparing checks with the last known dates before ``first_run``."""
    return flag_changes(checks, get_previous_dates(store, first_run, codes))


def publish_snapshot(store: Store, snapshots: DataFrame, run_seq: int) -> None:
    """Overwrite the published CSV with a run's snapshot, unless a later run is already published."""
    if all(published_run <= run_seq for published_run in store.snapshot.runs()):
        snapshot = snapshots.filter(col("run_seq") == run_seq)
        store.snapshot.replace(order_snapshot(snapshot), [run_seq])


def publish_links(store: Store, snapshots: DataFrame, runs: Sequence[int]) -> None:
    """Write the monograph file link for each change, if the checks were built from pages."""
    if "document_link" in snapshots.columns:
        changes_with_links = changed_rows(snapshots).filter(isnotnull("document_link"))
        store.document_links.write_runs(changes_with_links, runs)


def report_errors(
    store: Store, checks: DataFrame, runs: Sequence[int], rules: Rules = DEFAULT_RULES
) -> None:
    """Write a CSV list of network errors for each of the runs that has any."""
    store.errors.write_runs(
        get_network_errors(checks, rules).hint("rebalance", "run_seq"), runs
    )


def _build_checks_with_links(
    watchlist: DataFrame, responses: DataFrame, runs: Sequence[Run], rules: Rules
) -> DataFrame:
    link = extract_first_document_link(col("body"))
    return check_pages(watchlist, responses, runs, rules, document_link=link)
