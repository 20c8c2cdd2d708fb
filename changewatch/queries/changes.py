"""Change detection queries that compare delivered observations with the change log."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changewatch import schemas
from changewatch.operators import changes, run_reports
from changewatch.operators.checks import dedupe_observations, is_late, merge_feeds
from changewatch.operators.runs import get_run_numbers
from changewatch.plans import history as history_jobs
from changewatch.plans.current import merge_current_state, refresh_current_state
from changewatch.queries.checks import DEDUPE_OBSERVATIONS_SQL
from changewatch.queries.history import (
    HISTORY_SCAN_SQL,
    LAST_KNOWN_SQL,
    history_scan,
    last_known,
)
from changewatch.queries.pages import FETCH_OUTCOMES_SQL
from changewatch.queries.sql_terms import CODE, CODE_IN_URL, HAS_CHANGED
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store

_CHANGE = ["run_seq", "drug_code", "pm_update_date", "pm_update_date_old"]

# A merge processes any number of runs in one pass, so a backlog needs only a few batches.
_MERGE_BATCHES = 3


def build_change_flag_sql(checks_sql: str) -> str:
    """Build SQL adding the previous date and change flag to checks (one row per code and run)."""
    return f"""
    WITH c AS ({checks_sql})
    SELECT *, {HAS_CHANGED} AS has_changed
    FROM (SELECT c.*, coalesce(seen.pm_update_date, known.pm_update_date_old) AS pm_update_date_old
          FROM c
          ASOF LEFT JOIN (SELECT * FROM c WHERE pm_update_date IS NOT NULL) seen
              ON seen.drug_code = c.drug_code AND seen.run_seq < c.run_seq
          LEFT JOIN ({LAST_KNOWN_SQL}) known ON known.drug_code = c.drug_code)
    """


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the observations in run order and return the snapshot for each run."""
    checks = dedupe_observations(Dataset(spark, data_dir).observations)
    snapshots = changes.flag_changes(checks, last_known(spark, data_dir))
    return snapshots.select("run_seq", *schemas.SNAPSHOT.names)


REPLAY_RUNS_SQL = build_change_flag_sql(
    f"SELECT run_seq, * EXCLUDE (run_seq, n_rows) FROM ({DEDUPE_OBSERVATIONS_SQL})"
)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows flagged as changed across all replayed runs."""
    checks = dedupe_observations(Dataset(spark, data_dir).observations)
    detected_changes = changes.detect_changes(checks, last_known(spark, data_dir))
    return detected_changes.select("run_seq", *schemas.SNAPSHOT.names)


CHANGED_ROWS_SQL = f"SELECT * FROM ({REPLAY_RUNS_SQL}) WHERE has_changed = 1"


def history_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the replayed runs append to the history."""
    return changes.history_delta(changed_rows(spark, data_dir))


HISTORY_DELTA_SQL = f"""
SELECT drug_code, pm_update_date, checked_on AS detected_on, dpd_url, run_seq
FROM ({CHANGED_ROWS_SQL})
"""


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes checked, dates found and changes per run and fetch status."""
    checks = dedupe_observations(
        Dataset(spark, data_dir).observations, ["fetch_status"]
    )
    return run_reports.status_breakdown(
        changes.flag_changes(checks, last_known(spark, data_dir))
    )


STATUS_BREAKDOWN_SQL = f"""
SELECT run_seq, fetch_status, count(*) AS checked, count(pm_update_date) AS dated,
       count(*) FILTER (has_changed = 1) AS changed,
       count(*) / sum(count(*)) OVER (PARTITION BY run_seq) AS share
FROM ({REPLAY_RUNS_SQL}) GROUP BY run_seq, fetch_status
"""


def merged_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge captured pages and delivered observations into one timeline and detect changes."""
    data = Dataset(spark, data_dir)
    checks = merge_feeds(data.responses, data.observations)
    return changes.detect_changes(checks, last_known(spark, data_dir)).select(_CHANGE)


POOLED_DATES_SQL = f"""
SELECT run_seq, drug_code,
       if(count(pm_update_date) = count(*), max(pm_update_date), NULL) AS pm_update_date
FROM (SELECT run_seq, {CODE} AS drug_code, pm_update_date FROM observations
      UNION ALL SELECT run_seq, {CODE_IN_URL}, pm_update_date FROM ({FETCH_OUTCOMES_SQL}))
WHERE drug_code IS NOT NULL
GROUP BY run_seq, drug_code
"""

MERGED_FEED_CHANGES_SQL = f"""
SELECT * EXCLUDE (has_changed) FROM ({build_change_flag_sql(POOLED_DATES_SQL)}) WHERE has_changed = 1
"""


def change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change as first, return (to a previously seen date), forward or backward."""
    checks = dedupe_observations(Dataset(spark, data_dir).observations, columns=())
    detected_changes = changes.detect_changes(
        checks, last_known(spark, data_dir)
    ).select(_CHANGE)
    return changes.classify_changes(detected_changes, history_scan(spark, data_dir))


CHANGE_KINDS_SQL = f"""
WITH replayed AS ({REPLAY_RUNS_SQL})
SELECT run_seq, drug_code, pm_update_date, pm_update_date_old,
       CASE WHEN pm_update_date_old IS NULL THEN 'first'
            WHEN EXISTS (SELECT 1 FROM ({HISTORY_SCAN_SQL}) h
                         WHERE h.drug_code = r.drug_code AND h.pm_update_date = r.pm_update_date)
              OR EXISTS (SELECT 1 FROM replayed e WHERE e.run_seq < r.run_seq
                         AND e.drug_code = r.drug_code AND e.pm_update_date = r.pm_update_date)
            THEN 'return'
            WHEN pm_update_date > pm_update_date_old THEN 'forward' ELSE 'backward' END AS kind,
       CAST(pm_update_date - pm_update_date_old AS INT) AS shift_days
FROM replayed r WHERE has_changed = 1
"""


def confirmed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes confirmed by two consecutive successful checks, to reduce false alerts."""
    checks = dedupe_observations(
        Dataset(spark, data_dir).observations, ["fetch_status"]
    )
    return changes.confirm_changes(checks, last_known(spark, data_dir)).select(_CHANGE)


CONFIRMATIONS_SQL = f"""
SELECT run_seq, drug_code, pm_update_date FROM ({DEDUPE_OBSERVATIONS_SQL})
WHERE fetch_status = 'OK' AND pm_update_date IS NOT NULL
QUALIFY pm_update_date = lag(pm_update_date) OVER (PARTITION BY drug_code ORDER BY run_seq)
"""

CONFIRMED_CHANGES_SQL = f"""
SELECT * EXCLUDE (has_changed) FROM ({build_change_flag_sql(CONFIRMATIONS_SQL)}) WHERE has_changed = 1
"""


def history_append_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new changes to the stored history, export it in full as CSV and read it back."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    history_jobs.seed_history(store, data.change_log)
    history_jobs.backfill_history(store, data.observations)
    return history_jobs.export_history(store)


HISTORY_APPEND_EXPORT_SQL = f"""
SELECT drug_code, pm_update_date, detected_on, nullif(dpd_url, '') AS dpd_url,
       nullif(remark, '') AS remark
FROM (({HISTORY_SCAN_SQL}) UNION ALL BY NAME ({HISTORY_DELTA_SQL}))
"""


def last_known_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert runs in batches into the current-state table, which has one row per code."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    history_jobs.seed_history(store, data.change_log)
    refresh_current_state(store)
    observations = data.observations
    runs = get_run_numbers(observations)
    batch_size = max(1, math.ceil(len(runs) / _MERGE_BATCHES))
    for start in range(0, len(runs), batch_size):
        batch = observations.filter(
            col("run_seq").isin(runs[start : start + batch_size])
        )
        merge_current_state(store, batch)
    return store.current_state.read().drop("last_run_seq")


LAST_KNOWN_UPSERT_SQL = f"""
WITH observed AS (
    SELECT drug_code, arg_max(fetch_status, run_seq) AS last_status,
           arg_max(checked_on, run_seq) AS last_checked_on,
           arg_max(pm_update_date, run_seq) FILTER (has_changed = 1) AS new_date,
           arg_max(checked_on, run_seq) FILTER (has_changed = 1) AS changed_on,
           count(*) FILTER (has_changed = 1) AS n
    FROM ({REPLAY_RUNS_SQL}) GROUP BY drug_code
)
SELECT drug_code, coalesce(new_date, pm_update_date_old) AS pm_update_date,
       coalesce(changed_on, detected_on) AS detected_on, last_status, last_checked_on,
       coalesce(n, 0) AS n_changes
FROM ({LAST_KNOWN_SQL}) FULL JOIN observed USING (drug_code)
"""


def late_run_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history from on-time observations, apply late arrivals and return corrections."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    observations = data.observations
    history_jobs.seed_history(store, data.change_log)
    history_jobs.backfill_history(store, observations.filter(~is_late()))
    return history_jobs.repair_history(
        store, observations, observations.filter(is_late())
    )


LATE_RUN_REPAIR_SQL = f"""
WITH timely AS (SELECT * FROM observations WHERE CAST(received_at AS DATE) - checked_on <= 1)
SELECT run_seq, drug_code,
       CASE WHEN a.has_changed IS NULL THEN 'insert'
            WHEN b.has_changed IS NULL THEN 'delete' ELSE 'update' END AS action,
       a.pm_update_date AS date_before, b.pm_update_date AS date_after
FROM (WITH observations AS (SELECT * FROM timely) {CHANGED_ROWS_SQL}) a
FULL JOIN ({CHANGED_ROWS_SQL}) b USING (run_seq, drug_code)
WHERE a.pm_update_date IS DISTINCT FROM b.pm_update_date
"""
