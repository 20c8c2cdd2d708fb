"""Individual steps of the monitor pipeline, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changewatch.functions import codes, dates, pages, statuses
from changewatch.operators import (
    changes,
    checks,
    history,
    outcomes,
    run_reports,
    snapshots,
)
from changewatch.operators.responses import filter_ok_responses, deduplicate_responses
from changewatch.operators.runs import get_captured_runs, latest_run_subquery
from changewatch.operators.watchlist import clean_codes, get_watched_codes
from changewatch.plans.history import backfill_history, read_history, seed_history
from changewatch.plans.monitor import compare_with_history, publish_snapshot
from changewatch.queries import sql_terms as terms
from changewatch.queries.changes import (
    HISTORY_DELTA_SQL,
    REPLAY_RUNS_SQL,
    history_delta,
)
from changewatch.queries.checks import DEDUPE_OBSERVATIONS_SQL, ERROR_REPORT_SQL
from changewatch.queries.history import (
    HISTORY_SCAN_SQL,
    LAST_KNOWN_SQL,
    history_scan,
    last_known,
)
from changewatch.queries.monitor import PAGE_CHECKS_SQL, PAGE_SNAPSHOTS_SQL
from changewatch.queries.pages import FETCH_OUTCOMES_SQL, PAGE_DATES_SQL
from changewatch.queries.watchlist import WATCHLIST_LOAD_SQL
from changewatch.sources.inputs import (
    Dataset,
    read_first_existing,
    read_responses,
    read_snapshot,
    select_code,
)
from changewatch.sources.store import Store

# From the watchlist to the pages to request


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw watchlist from the first candidate path that exists."""
    return read_first_existing(spark, Dataset(spark, data_dir).watchlist_paths)


WATCHLIST_SCAN_SQL = "SELECT * FROM watchlist"


def select_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the watchlist's code column as a string. The column name must match exactly."""
    return select_code(watchlist_scan(spark, data_dir))


SELECT_KEY_SQL = "SELECT drug_code FROM watchlist"


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed value of each watchlist code."""
    raw_code = col("drug_code")
    return Dataset(spark, data_dir).watchlist.select(
        raw_code.alias("as_typed"), codes.normalize_code(raw_code).alias("drug_code")
    )


NORMALIZE_KEY_SQL = f"""
SELECT drug_code AS as_typed, if(drug_code IS NULL, NULL, coalesce({terms.CODE}, '')) AS drug_code
FROM watchlist
"""


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim watchlist codes and drop entries whose code is null or blank."""
    return clean_codes(Dataset(spark, data_dir).watchlist)


DROP_MISSING_KEYS_SQL = f"""
SELECT * REPLACE ({terms.CODE} AS drug_code) FROM watchlist WHERE {terms.CODE} IS NOT NULL
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watched codes."""
    return get_watched_codes(Dataset(spark, data_dir).watchlist)


DISTINCT_KEYS_SQL = f"SELECT drug_code FROM ({WATCHLIST_LOAD_SQL})"


def build_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched code with its page URL."""
    return distinct_keys(spark, data_dir).withColumn(
        "dpd_url", codes.page_url(col("drug_code"))
    )


BUILD_URL_SQL = f"SELECT drug_code, dpd_url FROM ({WATCHLIST_LOAD_SQL})"


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected checks: one row per watched code and captured run, with the run date."""
    dataset = Dataset(spark, data_dir)
    runs = get_captured_runs(dataset.responses, dataset.run_calendar)
    return get_watched_codes(dataset.watchlist).select(
        "drug_code", checks.explode_runs(runs)
    )


STAMP_RUN_DATE_SQL = f"SELECT drug_code, run_seq, checked_on FROM ({PAGE_CHECKS_SQL})"


# From request attempts to checks


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured request attempts with their declared schema."""
    return read_responses(spark, Dataset(spark, data_dir).path("responses"))


RESPONSE_SCAN_SQL = "SELECT * FROM responses"


def classify_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each attempt's response is retryable."""
    responses = response_scan(spark, data_dir)
    return deduplicate_responses(
        responses, "http_status", "error_kind", is_retryable=statuses.is_retryable()
    )


CLASSIFY_ATTEMPT_SQL = f"""
SELECT DISTINCT response_id, http_status, error_kind, {terms.IS_RETRYABLE} AS is_retryable
FROM responses
"""


def extract_labelled_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date string that the extraction rules match on each page."""
    date_text = pages.extract_labelled_date_text(col("lowered"))
    return deduplicate_responses(
        filter_ok_responses(response_scan(spark, data_dir)), date_text=date_text
    )


EXTRACT_LABELLED_DATE_SQL = f"SELECT response_id, date_text FROM ({PAGE_DATES_SQL})"


def detect_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each page states that no electronic monograph is available."""
    has_notice = pages.has_notice(col("lowered"))
    return deduplicate_responses(
        filter_ok_responses(response_scan(spark, data_dir)), has_notice=has_notice
    )


DETECT_NOTICE_SQL = f"SELECT response_id, has_notice FROM ({PAGE_DATES_SQL})"


def extract_any_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first date on each page, as the fallback attempt would."""
    date_text = pages.extract_any_date_text(col("body"))
    return deduplicate_responses(
        filter_ok_responses(response_scan(spark, data_dir)), first_date_text=date_text
    )


EXTRACT_ANY_DATE_SQL = f"SELECT response_id, first_date_text FROM ({PAGE_DATES_SQL})"


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt, if any, that determines the outcome for each page and run."""
    page_outcomes = outcomes.resolve_attempts(response_scan(spark, data_dir))
    return page_outcomes.select("run_seq", "dpd_url", "response_id", "attempt")


RESOLVE_ATTEMPTS_SQL = (
    f"SELECT run_seq, dpd_url, response_id, attempt FROM ({FETCH_OUTCOMES_SQL})"
)


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status for each page and run."""
    page_outcomes = outcomes.resolve_attempts(response_scan(spark, data_dir))
    return page_outcomes.select("run_seq", "dpd_url", "fetch_status")


LABEL_STATUS_SQL = f"SELECT run_seq, dpd_url, fetch_status FROM ({FETCH_OUTCOMES_SQL})"


def response_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the response used to check each watched code in each captured run."""
    dataset = Dataset(spark, data_dir)
    runs = get_captured_runs(dataset.responses, dataset.run_calendar)
    outcomes_by_code = checks.outcomes_by_code(dataset.responses, runs)
    joined = checks.join_outcomes(dataset.watchlist, outcomes_by_code, runs)
    return joined.select(
        "run_seq", "drug_code", "response_id", "attempt", "fetch_status"
    )


RESPONSE_LOOKUP_SQL = f"""
SELECT run_seq, drug_code, response_id, attempt, outcomes.fetch_status
FROM ({PAGE_CHECKS_SQL}) LEFT JOIN ({FETCH_OUTCOMES_SQL}) outcomes USING (run_seq, dpd_url)
"""


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check result (URL, date and status) for each watched code and captured run."""
    dataset = Dataset(spark, data_dir)
    runs = get_captured_runs(dataset.responses, dataset.run_calendar)
    return checks.check_pages(dataset.watchlist, dataset.responses, runs)


OBSERVATIONS_SQL = PAGE_CHECKS_SQL


# From checks and history to snapshots


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of each monograph date in the change log."""
    raw_date = col("pm_update_date")
    return Dataset(spark, data_dir).change_log.select(
        "drug_code",
        raw_date.alias("date_text"),
        dates.parse_date(raw_date).alias("pm_update_date"),
    )


PARSE_DATE_SQL = f"""
SELECT drug_code, pm_update_date AS date_text, {terms.day("pm_update_date")} AS pm_update_date
FROM change_log
"""


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged code's last known date, the baseline for change detection."""
    return last_known(spark, data_dir).select("drug_code", "pm_update_date_old")


PREVIOUS_VALUE_SQL = f"SELECT drug_code, pm_update_date_old FROM ({LAST_KNOWN_SQL})"


def _load_observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = checks.dedupe_observations(
        Dataset(spark, data_dir).observations, columns=()
    )
    return deduped.drop("n_rows")


def join_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observed date to the code's last known date in the change log."""
    return changes.with_previous_date(
        _load_observed_dates(spark, data_dir), last_known(spark, data_dir)
    )


JOIN_LAST_KNOWN_SQL = f"""
SELECT drug_code, run_seq, pm_update_date, pm_update_date_old
FROM ({DEDUPE_OBSERVATIONS_SQL}) LEFT JOIN ({PREVIOUS_VALUE_SQL}) USING (drug_code)
"""


def change_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed date with the previous date and the resulting change flag."""
    return changes.flag_changes(
        _load_observed_dates(spark, data_dir), last_known(spark, data_dir)
    )


CHANGE_FLAG_SQL = (
    f"SELECT * EXCLUDE (dpd_url, fetch_status, checked_on) FROM ({REPLAY_RUNS_SQL})"
)


def history_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag changes against an empty history, where each code's first date counts as a change."""
    return compare_with_history(
        Store.scratch(spark), _load_observed_dates(spark, data_dir), first_run=0
    )


HISTORY_BOOTSTRAP_SQL = f"""
WITH nothing AS (SELECT * FROM change_log WHERE false)
SELECT * FROM (WITH change_log AS (SELECT * FROM nothing) {CHANGE_FLAG_SQL})
"""


# From snapshots to outputs


def order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of the latest observation run, sorted lexicographically by code."""
    feed = Dataset(spark, data_dir).observations
    previous = last_known(spark, data_dir)
    snapshot = changes.snapshots_since(
        feed, previous, latest_run_subquery(clean_codes(feed))
    )
    return snapshots.order_snapshot(snapshot)


ORDER_SNAPSHOT_SQL = f"""
SELECT * EXCLUDE (run_seq) FROM ({REPLAY_RUNS_SQL})
QUALIFY run_seq = max(run_seq) OVER () ORDER BY drug_code
"""


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest captured run's snapshot and read it back from the published path."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    if runs := get_captured_runs(dataset.responses, dataset.run_calendar):
        prior_checks = checks.requested_checks(
            dataset.watchlist, dataset.responses, runs[:-1]
        )
        prior_dates = prior_checks.select("run_seq", "drug_code", "pm_update_date")
        latest_checks = checks.check_pages(
            dataset.watchlist, dataset.responses, runs[-1:]
        )
        all_checks = latest_checks.unionByName(prior_dates, allowMissingColumns=True)
        flagged = changes.flag_changes(all_checks, last_known(spark, data_dir))
        publish_snapshot(store, flagged, runs[-1].run_seq)
        return read_snapshot(spark, store.snapshot.address)
    return store.snapshot.read()


SNAPSHOT_SINK_SQL = f"""
SELECT * EXCLUDE (run_seq) FROM ({PAGE_SNAPSHOTS_SQL}) QUALIFY run_seq = max(run_seq) OVER ()
"""


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log with the observed changes appended."""
    return history.append_history(
        history_scan(spark, data_dir), history_delta(spark, data_dir)
    )


APPEND_HISTORY_SQL = f"({HISTORY_SCAN_SQL}) UNION ALL BY NAME ({HISTORY_DELTA_SQL})"


def history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history from the change log, backfill the observed changes and read it back."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    seed_history(store, dataset.change_log)
    backfill_history(store, dataset.observations)
    return read_history(store)


HISTORY_SINK_SQL = APPEND_HISTORY_SQL


def _count_per_run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    counts = (
        change_flag(spark, data_dir)
        .groupBy("run_seq")
        .agg(*run_reports.snapshot_count_aggregates())
    )
    return counts.select("run_seq", name)


def count_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes checked per observation run, including failed checks."""
    return _count_per_run(spark, data_dir, "checked")


COUNT_CHECKED_SQL = (
    f"SELECT run_seq, count(*) AS checked FROM ({REPLAY_RUNS_SQL}) GROUP BY run_seq"
)


def count_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid dates found per run, which can differ from the number of OK statuses."""
    return _count_per_run(spark, data_dir, "dated")


COUNT_DATED_SQL = f"""
SELECT run_seq, count(pm_update_date) AS dated FROM ({REPLAY_RUNS_SQL}) GROUP BY run_seq
"""


def count_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes detected per run, returning 0 for runs with none."""
    return _count_per_run(spark, data_dir, "changed")


COUNT_CHANGED_SQL = f"""
SELECT run_seq, count(*) FILTER (has_changed = 1) AS changed
FROM ({REPLAY_RUNS_SQL}) GROUP BY run_seq
"""


def nonempty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-row notice of the network errors in the observations, or no row without any."""
    deduped = checks.dedupe_observations(
        Dataset(spark, data_dir).observations, ["fetch_status"]
    )
    return run_reports.aggregate_if_nonempty(
        run_reports.get_network_errors(deduped),
        F.min("run_seq").alias("first_run_seq"),
        F.max("run_seq").alias("last_run_seq"),
    )


NONEMPTY_GATE_SQL = f"""
SELECT count(*) AS n_rows, min(run_seq) AS first_run_seq, max(run_seq) AS last_run_seq
FROM ({ERROR_REPORT_SQL}) HAVING count(*) > 0
"""
