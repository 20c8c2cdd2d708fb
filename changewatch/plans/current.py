"""Maintain the current-state table, one row per code, so that runs avoid a full history scan.

The table's metadata records which history writes it reflects. Before use, it is incrementally
updated with the changes from runs applied since, upserting only the affected codes. If earlier
history was rewritten, the table is rebuilt. It therefore stays consistent with the history no
matter where a job was interrupted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from changewatch.operators.changes import initial_state, merge_into_state
from changewatch.operators.checks import dedupe_observations
from changewatch.operators.history import last_known
from changewatch.operators.runs import get_run_numbers
from changewatch.operators.watchlist import clean_codes
from changewatch.sources.store import Store
from changewatch.sources.tables import KeyedTable


def get_previous_dates(
    store: Store, first_run: int, codes: DataFrame | None = None
) -> DataFrame:
    """Return each code's last known date before ``first_run``, as ``pm_update_date_old``.

    If ``codes`` is given, rows for other codes may be omitted.
    """
    applied_runs = store.applied_history.runs()
    # Exclude runs that were merged into the table but never applied to the history.
    if store.current_state.runs() - applied_runs:
        return _read_last_known(store, [run for run in applied_runs if run < first_run])
    refresh_current_state(store, before=first_run)
    current_state = store.current_state.read(codes)
    return current_state.select(
        "drug_code", col("pm_update_date").alias("pm_update_date_old")
    )


def refresh_current_state(store: Store, before: float = math.inf) -> None:
    """Sync the table with the imported log and the applied runs earlier than ``before``."""
    table = store.current_state
    runs = sorted(run for run in store.applied_history.runs() if run < before)
    last_synced_run = table.note().get("last_run")
    new_runs = [run for run in runs if last_synced_run is None or run > last_synced_run]
    is_consistent = table.note() == get_history_metadata(
        store, runs[: len(runs) - len(new_runs)]
    )
    if not is_consistent or max(table.runs(), default=-math.inf) >= min(
        new_runs, default=before
    ):
        bootstrap_from_history(store, table, runs)
    elif new_runs:
        new_history = store.applied_history.read(new_runs)
        checks = new_history.withColumns(
            {"checked_on": col("detected_on"), "fetch_status": lit(None).cast("string")}
        )
        table.upsert(
            merge_into_state(table.read(new_history), checks),
            new_runs,
            get_history_metadata(store, runs),
        )


def bootstrap_from_history(
    store: Store, table: KeyedTable, runs: Sequence[int]
) -> None:
    """Rebuild a current-state table from the imported log and the given applied runs."""
    table.replace(
        initial_state(_read_last_known(store, runs)),
        runs,
        get_history_metadata(store, runs),
    )


def build_upsert_rows(table: KeyedTable, observations: DataFrame) -> DataFrame:
    """Return updated state rows for the observed codes only, each with its ``changes``."""
    checks = dedupe_observations(observations.filter(_is_after_history(table)))
    return merge_into_state(table.read(clean_codes(observations)), checks)


def merge_current_state(store: Store, observations: DataFrame) -> DataFrame:
    """Upsert runs of observations into the table, writing only the codes they checked.

    Returns the checks that were skipped because the history, or their code's state, is already at
    or past their run. Merging a run is therefore idempotent.
    """
    refresh_current_state(store)
    table = store.current_state
    previous_state = table.read(clean_codes(observations)).select(
        "drug_code", "last_run_seq"
    )
    is_stale = ~_is_after_history(table) | (col("run_seq") <= col("last_run_seq"))
    table.upsert(build_upsert_rows(table, observations), get_run_numbers(observations))
    return (
        dedupe_observations(observations)
        .join(previous_state, "drug_code", "left")
        .filter(is_stale)
    )


def get_history_metadata(store: Store, runs: Sequence[int]) -> dict:
    """Return metadata identifying the history version as of the last of these applied runs."""
    writes = store.applied_history.last_writes()
    return {
        "imported": store.imported_history.version(),
        "applied": max((writes[run].number for run in runs), default=0),
        "last_run": max(runs, default=None),
    }


def _is_after_history(table: KeyedTable) -> Column:
    last_run = table.note().get("last_run")
    return lit(True) if last_run is None else col("run_seq") > last_run


def _read_last_known(store: Store, runs: Sequence[int]) -> DataFrame:
    return last_known(store.imported_history.read(), store.applied_history.read(runs))
