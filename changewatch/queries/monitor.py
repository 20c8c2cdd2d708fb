"""Queries that run the monitor on the captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from changewatch.functions.pages import extract_first_document_link
from changewatch.operators import checks
from changewatch.operators.alerts import with_direct_links
from changewatch.operators.changes import detect_changes
from changewatch.operators.history import parse_history
from changewatch.operators.runs import arrived_within, get_captured_runs
from changewatch.plans import monitor
from changewatch.plans.alerting import alert_on_backlog, monitor_and_alert
from changewatch.plans.deliveries import apply_pages
from changewatch.plans.history import read_history, seed_history
from changewatch.plans.monitor import MonitorInputs
from changewatch.plans.rule_trials import evaluate_rule_sets
from changewatch.queries.changes import build_change_flag_sql
from changewatch.queries.history import HISTORY_SCAN_SQL, LAST_KNOWN_SQL, last_known
from changewatch.queries.pages import (
    DECIDING_PAGES_SQL,
    FETCH_OUTCOMES_SQL,
    RULE_SET_EXTRACTION_SQL,
)
from changewatch.queries.sql_terms import (
    DOCUMENT_LINKS,
    IS_ERROR,
    IS_RETRYABLE,
    IS_TIMEOUT,
)
from changewatch.queries.watchlist import WATCHLIST_LOAD_SQL
from changewatch.sources.inputs import Dataset, read_change_log, read_snapshot
from changewatch.sources.store import Store

CAPTURED_RUNS_SQL = """
SELECT run_seq, run_date FROM run_calendar WHERE run_seq IN (SELECT run_seq FROM responses)
"""

# One row per watched code and captured run, with the page's fetch outcome.
PAGE_CHECKS_SQL = f"""
SELECT run_seq, drug_code, dpd_url, pm_update_date,
       coalesce(fetch_status, 'FAILED') AS fetch_status, run_date AS checked_on
FROM (SELECT drug_code, dpd_url,
             unnest((SELECT list(run_seq) FROM ({CAPTURED_RUNS_SQL}))) AS run_seq
      FROM ({WATCHLIST_LOAD_SQL}))
JOIN run_calendar USING (run_seq)
LEFT JOIN ({FETCH_OUTCOMES_SQL}) USING (run_seq, dpd_url)
"""

LAST_PAGE_CHECKS_SQL = (
    f"SELECT * FROM ({PAGE_CHECKS_SQL}) QUALIFY run_seq = max(run_seq) OVER ()"
)


def _build_inputs(data: Dataset) -> MonitorInputs:
    return MonitorInputs(
        data.watchlist_paths, data.path("responses"), data.path("change_log")
    )


def _run_catch_up(spark: SparkSession, data_dir: str) -> monitor.RunResult:
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    return monitor.catch_up(
        spark, _build_inputs(data), data.path("run_calendar"), store.path
    )


def monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest captured run and return its published snapshot."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    if runs := get_captured_runs(data.responses, data.run_calendar):
        monitor.run_monitor(spark, _build_inputs(data), store.path, runs[-1])
    return store.snapshot.read()


MONITOR_RUN_SQL = (
    f"SELECT * EXCLUDE (run_seq) FROM ({build_change_flag_sql(LAST_PAGE_CHECKS_SQL)})"
)


def monitor_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the earliest captured run with no prior history and return the resulting history."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    if runs := get_captured_runs(data.responses, data.run_calendar):
        inputs = MonitorInputs(data.watchlist_paths, data.path("responses"))
        monitor.run_monitor(spark, inputs, store.path, runs[0])
    return read_history(store).drop("run_seq")


MONITOR_FIRST_RUN_SQL = f"""
SELECT drug_code, pm_update_date, checked_on AS detected_on, dpd_url FROM ({PAGE_CHECKS_SQL})
QUALIFY run_seq = min(run_seq) OVER () AND pm_update_date IS NOT NULL
"""


def monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the latest run publishes its snapshot, then restart and rerun it.

    Returns the stored history. Recovery is idempotent, so it matches that of one uninterrupted run.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    inputs = _build_inputs(data)
    watchlist, responses = monitor.prepare_inputs(store, inputs)
    if runs := get_captured_runs(responses, data.run_calendar):
        run = runs[-1]
        page_checks = checks.check_pages(watchlist, responses, [run])
        snapshot = monitor.compare_with_history(store, page_checks, run.run_seq)
        monitor.publish_snapshot(store, snapshot, run.run_seq)
        for _attempt in ("restart", "repeat"):
            monitor.run_monitor(spark, inputs, store.path, run)
    return read_history(store).drop("remark")


MONITOR_RESTART_SQL = f"""
SELECT * EXCLUDE (remark) FROM ({HISTORY_SCAN_SQL})
UNION ALL
SELECT drug_code, pm_update_date, checked_on, dpd_url, run_seq
FROM ({build_change_flag_sql(LAST_PAGE_CHECKS_SQL)}) WHERE has_changed = 1
"""


def monitor_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all captured runs in order and return the rows appended to the history."""
    return _run_catch_up(spark, data_dir).changes


PAGE_SNAPSHOTS_SQL = build_change_flag_sql(PAGE_CHECKS_SQL)

MONITOR_SCHEDULED_RUNS_SQL = f"""
SELECT drug_code, pm_update_date, checked_on AS detected_on, dpd_url, run_seq
FROM ({PAGE_SNAPSHOTS_SQL}) WHERE has_changed = 1
"""


def monitor_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all captured runs, write their error reports and return summary metrics per run."""
    return _run_catch_up(spark, data_dir).summaries


MONITOR_RUN_REPORT_SQL = f"""
SELECT run_seq, run_date, count(drug_code) AS checked, count(pm_update_date) AS dated,
       count(*) FILTER (has_changed = 1) AS changed, count(*) FILTER ({IS_ERROR}) AS errors
FROM ({CAPTURED_RUNS_SQL}) LEFT JOIN ({PAGE_SNAPSHOTS_SQL}) USING (run_seq)
GROUP BY run_seq, run_date
"""


def monitor_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest run and return the alerts generated from its published files."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    if runs := get_captured_runs(data.responses, data.run_calendar):
        return monitor_and_alert(spark, _build_inputs(data), store.path, runs[-1]).drop(
            "run_seq"
        )
    return store.alerts.read().drop("run_seq")


MONITOR_TO_ALERTS_SQL = f"""
SELECT drug_code, pm_update_date, dpd_url FROM ({MONITOR_RUN_SQL}) WHERE has_changed = 1
"""


def alert_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes from all captured runs with a document link, falling back to the page URL."""
    data = Dataset(spark, data_dir)
    runs = get_captured_runs(data.responses, data.run_calendar)
    link = extract_first_document_link(col("body"))
    page_checks = checks.requested_checks(
        data.watchlist, data.responses, runs, document_link=link
    )
    return with_direct_links(detect_changes(page_checks, last_known(spark, data_dir)))


ALERT_DOCUMENT_LINKS_SQL = f"""
SELECT run_seq, drug_code, alerts.pm_update_date, coalesce({DOCUMENT_LINKS}[1], dpd_url) AS link,
       len({DOCUMENT_LINKS}) > 0 AS is_direct
FROM ({MONITOR_SCHEDULED_RUNS_SQL}) alerts JOIN ({DECIDING_PAGES_SQL}) USING (run_seq, dpd_url)
"""


def announce_alerts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert three hours into each run and again after all pages arrive; return the alert log.

    Late-arriving pages correct the history, but the second delivery skips alerts already sent.
    """
    data = Dataset(spark, data_dir)
    store_path = Store.scratch(spark).path
    is_on_time = arrived_within(data.run_calendar, hours=3)
    for delivery_no, arrival_filter in enumerate((is_on_time, ~is_on_time), start=1):
        store = Store(spark, store_path)
        if not store.imported_history.exists():
            seed_history(store, data.change_log)
        apply_pages(
            store,
            data.responses.filter(arrival_filter),
            data.watchlist,
            data.run_calendar,
        )
        alert_on_backlog(store, delivery_no)
    return store.alerts.read().drop("dpd_url")


ANNOUNCE_ALERTS_ONCE_SQL = f"""
WITH timely AS (
    SELECT responses.* FROM responses JOIN run_calendar USING (run_seq)
    WHERE received_at <= started_at + INTERVAL 3 HOUR
), early AS (
    WITH responses AS (SELECT * FROM timely) {ALERT_DOCUMENT_LINKS_SQL}
), complete AS (
    SELECT *, lead(run_seq) OVER (PARTITION BY drug_code ORDER BY run_seq) AS next_run
    FROM ({ALERT_DOCUMENT_LINKS_SQL})
), told AS (
    SELECT run_seq, drug_code, pm_update_date, link, 1 AS delivery_no FROM early
    UNION ALL
    SELECT run_seq, drug_code, pm_update_date, link, 2 FROM complete c WHERE NOT EXISTS (
        SELECT 1 FROM early e
        WHERE e.drug_code = c.drug_code AND e.pm_update_date = c.pm_update_date
          AND e.run_seq >= c.run_seq AND (c.next_run IS NULL OR e.run_seq < c.next_run))
), cut AS (
    SELECT *, (row_number() OVER delivery - 1) // 50 AS lot
    FROM told WINDOW delivery AS (PARTITION BY run_seq, delivery_no ORDER BY drug_code)
)
SELECT * EXCLUDE (lot),
       CAST(dense_rank() OVER (PARTITION BY run_seq ORDER BY delivery_no, lot) AS INT) AS digest_no
FROM cut
"""


def monitor_public_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published snapshot and change log from their fixed paths, as a consumer would.

    Starting with no log, the monitor is invoked for all runs but the latest, then for the latest.
    Each snapshot row is joined with its code's log row count and first and last detection dates.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    snapshot = store.snapshot.read()
    change_log = store.history_export.read()
    if runs := get_captured_runs(data.responses, data.run_calendar):
        log_path = store.history_export.address
        calendar_path = data.path("run_calendar")
        inputs = MonitorInputs(data.watchlist_paths, data.path("responses"), log_path)
        for before in (runs[-1].run_seq, None):
            monitor.catch_up(
                spark, inputs, calendar_path, store.path, before=before, export=True
            )
        snapshot = read_snapshot(spark, store.snapshot.address)
        change_log = parse_history(read_change_log(spark, log_path))
    log_stats = change_log.groupBy("drug_code").agg(
        count("*").alias("n_logged"),
        F.min("detected_on").alias("first_detected_on"),
        F.max("detected_on").alias("last_detected_on"),
    )
    return snapshot.join(log_stats, "drug_code", "left").fillna({"n_logged": 0})


MONITOR_PUBLIC_FILES_SQL = f"""
WITH no_log AS (SELECT * FROM change_log LIMIT 0),
snapshots AS (WITH change_log AS (SELECT * FROM no_log) SELECT * FROM ({PAGE_SNAPSHOTS_SQL}))
SELECT * EXCLUDE (run_seq), count(*) FILTER (has_changed = 1) OVER code AS n_logged,
       min(checked_on) FILTER (has_changed = 1) OVER code AS first_detected_on,
       max(checked_on) FILTER (has_changed = 1) OVER code AS last_detected_on
FROM snapshots WINDOW code AS (PARTITION BY drug_code) QUALIFY run_seq = max(run_seq) OVER ()
"""


def rule_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that each configured rule set would insert, update or delete."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    seed_history(store, data.change_log)
    runs = get_captured_runs(data.responses, data.run_calendar)
    return evaluate_rule_sets(
        store, data.watchlist, data.responses, runs, data.extraction_rules
    )


RULE_CHANGE_BACKFILL_SQL = f"""
WITH names AS (SELECT list(DISTINCT rule_set) FROM extraction_rules), reread AS (
    SELECT rule_set, run_seq, drug_code, taken.pm_update_date AS date_after
    FROM ({PAGE_CHECKS_SQL}) checks
    JOIN ({DECIDING_PAGES_SQL}) USING (run_seq, dpd_url)
    JOIN ({RULE_SET_EXTRACTION_SQL}) taken USING (response_id)
    WHERE checks.fetch_status IN ('OK', 'NO_E_PM', 'NOT_FOUND')
    UNION ALL
    SELECT unnest((FROM names)), run_seq, drug_code, pm_update_date
    FROM ({PAGE_CHECKS_SQL}) WHERE fetch_status = 'OK_FALLBACK'
), trial AS (
    SELECT rule_set, reread.run_seq, drug_code, date_after
    FROM reread LEFT JOIN ({LAST_KNOWN_SQL}) USING (drug_code) WHERE date_after IS NOT NULL
    QUALIFY date_after IS DISTINCT FROM coalesce(
        lag(date_after) OVER (PARTITION BY rule_set, drug_code ORDER BY reread.run_seq),
        pm_update_date_old)
), present AS (
    SELECT unnest((FROM names)) AS rule_set, run_seq, drug_code, pm_update_date AS date_before
    FROM ({MONITOR_SCHEDULED_RUNS_SQL})
)
SELECT rule_set, run_seq, drug_code,
       CASE WHEN date_before IS NULL THEN 'insert'
            WHEN date_after IS NULL THEN 'delete' ELSE 'update' END AS action,
       date_before, date_after
FROM present FULL JOIN trial USING (rule_set, run_seq, drug_code)
WHERE date_before IS DISTINCT FROM date_after
"""


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending first attempts, retries and fallbacks per run, with earliest request times."""
    data = Dataset(spark, data_dir)
    runs = get_captured_runs(data.responses, data.run_calendar)
    return checks.pending_requests(data.watchlist, data.responses, runs)


PENDING_REQUESTS_SQL = f"""
WITH tries AS (
    SELECT run_seq, dpd_url, attempt AS tried, {IS_RETRYABLE} AS retryable,
           fetched_at + to_milliseconds(coalesce(elapsed_ms, 0))
                      + to_seconds(attempt * if({IS_TIMEOUT}, 5, 4)) AS paused_until
    FROM responses WHERE attempt BETWEEN 1 AND 6
)
SELECT run_seq, drug_code, dpd_url, coalesce(max(tried), 0) + 1 AS attempt,
       max(paused_until) AS not_before
FROM ({PAGE_CHECKS_SQL}) LEFT JOIN tries USING (run_seq, dpd_url)
GROUP BY run_seq, drug_code, dpd_url
HAVING count(*) FILTER (NOT retryable OR tried = 6) = 0
"""
