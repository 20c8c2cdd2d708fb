"""Queries over published snapshots."""

from pyspark.sql import DataFrame, SparkSession

from changewatch import schemas
from changewatch.operators import snapshots
from changewatch.operators.changes import snapshots_since
from changewatch.operators.runs import latest_run_subquery, get_run_numbers
from changewatch.operators.watchlist import clean_codes
from changewatch.plans.ingest import import_snapshots
from changewatch.plans.monitor import publish_snapshot
from changewatch.queries.changes import REPLAY_RUNS_SQL
from changewatch.queries.history import HISTORY_SCAN_SQL, history_scan, last_known
from changewatch.queries.sql_terms import day, trim_sql
from changewatch.sources.inputs import Dataset, read_snapshot
from changewatch.sources.scratch import temporarily
from changewatch.sources.store import Store


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two latest observation runs as CSV in order, the second replacing the first.

    Returns the rows read back from the published snapshot path, with their row numbers.
    """
    observations = Dataset(spark, data_dir).observations
    store = Store.scratch(spark)
    if not (runs := get_run_numbers(clean_codes(observations))[-2:]):
        return snapshots.with_file_order_row_numbers(store.snapshot.read())
    latest_snapshots = snapshots_since(
        observations, last_known(spark, data_dir), runs[0]
    )
    with temporarily(latest_snapshots, "snapshots") as materialized_snapshots:
        for run_seq in runs:
            publish_snapshot(store, materialized_snapshots, run_seq)
    return snapshots.with_file_order_row_numbers(
        read_snapshot(spark, store.snapshot.address)
    )


SNAPSHOT_PUBLISH_SQL = f"""
WITH replayed AS ({REPLAY_RUNS_SQL})
SELECT row_number() OVER (ORDER BY drug_code) AS row_no, drug_code, nullif(dpd_url, '') AS dpd_url,
       pm_update_date, nullif(fetch_status, '') AS fetch_status, checked_on, pm_update_date_old,
       has_changed
FROM replayed WHERE run_seq = (SELECT max(run_seq) FROM replayed)
"""


def snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all published snapshot lines as typed rows, quarantining invalid lines."""
    return import_snapshots(
        Store.scratch(spark), Dataset(spark, data_dir).snapshot_lines
    )


_SEVEN_FIELDS = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)

SNAPSHOT_IMPORT_SQL = rf"""
WITH split AS (
    SELECT line_id, run_seq,
           regexp_extract(regexp_replace(line_text, '\r$', ''), '^{_SEVEN_FIELDS}$',
                          ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS s
    FROM snapshot_lines WHERE line_no <> 1
), unquoted AS (
    SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
               FOR x IN [s.a, s.b, s.c, s.d, s.e, s.f, s.g]] AS v
    FROM split
)
SELECT line_id, run_seq, {trim_sql("v[1]")} AS drug_code, v[2] AS dpd_url,
       {day("v[3]")} AS pm_update_date, v[4] AS fetch_status, {day("v[5]")} AS checked_on,
       {day("v[6]")} AS pm_update_date_old, TRY_CAST(v[7] AS INT) AS has_changed
FROM unquoted
WHERE drug_code IS NOT NULL AND v[7] IN ('0', '1') AND checked_on IS NOT NULL
  AND (v[3] IS NULL OR pm_update_date IS NOT NULL)
  AND (v[6] IS NULL OR pm_update_date_old IS NOT NULL)
"""


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the latest published snapshot as typed rows."""
    lines = Dataset(spark, data_dir).snapshot_lines
    latest_lines = lines.filter(lines.run_seq == latest_run_subquery(lines))
    return snapshots.get_valid_lines(latest_lines).select(*schemas.SNAPSHOT.names)


SNAPSHOT_SCAN_SQL = f"""
SELECT * EXCLUDE (line_id, run_seq) FROM ({SNAPSHOT_IMPORT_SQL})
WHERE run_seq = (SELECT max(run_seq) FROM snapshot_lines)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots, including removed codes and lost dates that change flags miss."""
    return snapshots.diff_snapshots(
        snapshots.get_valid_lines(Dataset(spark, data_dir).snapshot_lines)
    )


SNAPSHOT_DIFF_SQL = f"""
WITH firsts AS (
    SELECT run_seq AS run, drug_code, pm_update_date AS d FROM ({SNAPSHOT_IMPORT_SQL})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY run_seq, drug_code)
), pairs AS (
    SELECT run AS run_seq, lag(run) OVER (ORDER BY run) AS previous_run_seq
    FROM firsts GROUP BY run QUALIFY previous_run_seq IS NOT NULL
)
SELECT run_seq, previous_run_seq, drug_code,
       CASE WHEN a.run IS NULL THEN 'added' WHEN b.run IS NULL THEN 'removed'
            WHEN a.d IS NULL THEN 'date_found' WHEN b.d IS NULL THEN 'date_lost'
            ELSE 'date_changed' END AS difference,
       a.d AS date_before, b.d AS date_after
FROM (SELECT * FROM pairs JOIN firsts ON run = previous_run_seq) a
FULL JOIN (SELECT * FROM pairs JOIN firsts ON run = run_seq) b
    USING (run_seq, previous_run_seq, drug_code)
WHERE a.run IS NULL OR b.run IS NULL OR a.d IS DISTINCT FROM b.d
"""


def snapshot_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes written to the snapshot or history but not both, e.g. by an interrupted run."""
    lines = Dataset(spark, data_dir).snapshot_lines
    return snapshots.reconcile_with_history(lines, history_scan(spark, data_dir))


SNAPSHOT_HISTORY_RECONCILE_SQL = f"""
WITH published AS (
    SELECT run_seq, drug_code, pm_update_date FROM ({SNAPSHOT_IMPORT_SQL})
    WHERE has_changed = 1 AND pm_update_date IS NOT NULL
), logged AS (
    SELECT run_seq, drug_code, pm_update_date FROM ({HISTORY_SCAN_SQL})
    WHERE run_seq IN (SELECT run_seq FROM snapshot_lines) AND pm_update_date IS NOT NULL
)
SELECT *, 'snapshot' AS found_in FROM (SELECT * FROM published EXCEPT SELECT * FROM logged)
UNION ALL
SELECT *, 'history' FROM (SELECT * FROM logged EXCEPT SELECT * FROM published)
"""
