"""Jobs that look after the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changewatch.operators import changes
from changewatch.operators.checks import dedupe_observations
from changewatch.operators.history import (
    append_history,
    compact,
    last_known,
    rows_without_code,
    parse_history,
)
from changewatch.operators.runs import get_run_numbers
from changewatch.operators.watchlist import clean_codes
from changewatch.plans.concurrency import run_concurrently
from changewatch.plans.current import get_history_metadata
from changewatch.sources.inputs import read_change_log
from changewatch.sources.scratch import materialize
from changewatch.sources.store import Store


def read_history(store: Store) -> DataFrame:
    """The store's whole history: the imported log and what runs have added. It may be empty."""
    return append_history(store.imported_history.read(), store.applied_history.read())


def seed_history(store: Store, log: DataFrame) -> None:
    """Make an older change log, with its dates as text, the start of the store's history."""
    store.imported_history.replace(parse_history(log))


def import_history(
    store: Store, log_path: str, file_format: str | None = None
) -> DataFrame:
    """Take over a change log from files, set its rows without a code aside, and return the rest.

    An import takes the place of the one before, so importing the same files again adds nothing.
    CSV files with broken rows are refused before anything is written.
    """
    log = read_change_log(store.spark, log_path, file_format)
    run_concurrently(
        store.spark,
        lambda: store.rejected_log_rows.replace(rows_without_code(log)),
        lambda: seed_history(store, log),
    )
    return store.imported_history.read()


def export_history(store: Store) -> DataFrame:
    """Publish the whole history as CSV, without run numbers, and return it as read back.

    If the last export is still up to date, it is not written again.
    """
    state = get_history_metadata(store, sorted(store.applied_history.runs()))
    if store.history_export.note() == state:
        store.history_export.point_to_newest()
    else:
        store.history_export.replace(read_history(store).drop("run_seq"), note=state)
    return store.history_export.read()


def compact_history(store: Store) -> DataFrame:
    """Rid the imported log of rows that say nothing new, and put the runs' rows in one write.

    Runs that are waiting to be applied again stay apart, so that they can still be told.
    """
    applied = store.applied_history
    store.imported_history.replace(compact(store.imported_history.read()))
    applied.write_runs(
        applied.read(), applied.settled(applied.runs()), applied.input_sizes()
    )
    return read_history(store)


def _replay_history(store: Store, checks: DataFrame) -> DataFrame:
    previous = last_known(store.imported_history.read())
    return changes.history_delta(changes.detect_changes(checks, previous))


def backfill_history(store: Store, observations: DataFrame) -> None:
    """Store the changes of all runs since the imported log, found in one pass over them."""
    delta = _replay_history(store, dedupe_observations(observations))
    store.applied_history.write_runs(delta, get_run_numbers(observations))


def repair_history(
    store: Store, observations: DataFrame, late: DataFrame | None = None
) -> DataFrame:
    """Correct a backfilled history for observations that came late, and return the corrections.

    ``observations`` is the whole feed. If it is known which of them are ``late``, only their codes
    are replayed. Runs are written from the first corrected one on. Repairing again does nothing.
    """
    affected = clean_codes(
        (observations if late is None else late).select("drug_code")
    ).distinct()
    checks = dedupe_observations(observations).join(affected, "drug_code", "left_semi")
    correct = _replay_history(store, checks)
    stored = store.applied_history.read()
    corrections = materialize(
        changes.history_corrections(
            stored.join(affected, "drug_code", "left_semi"), correct
        ),
        "corrections",
    )
    if corrected := get_run_numbers(corrections):
        later = {run for run in store.applied_history.runs() if run > corrected[0]}
        repaired = changes.apply_corrections(stored, corrections)
        store.applied_history.write_runs(repaired, later.union(corrected))
    return corrections.drop("detected_on", "dpd_url")
