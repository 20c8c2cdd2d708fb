"""Queries on delivered observations that report check outcomes by run and by code."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import checks, code_reports, run_reports
from changewatch.operators.runs import get_run_numbers
from changewatch.plans.monitor import report_errors
from changewatch.queries.sql_terms import CODE, IS_ERROR
from changewatch.queries.watchlist import WATCHLIST_LOAD_SQL
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store


def _load_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.dedupe_observations(
        Dataset(spark, data_dir).observations, ["fetch_status"]
    )


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by code and run, as the monitor does before comparing dates."""
    return checks.dedupe_observations(Dataset(spark, data_dir).observations).select(
        "drug_code",
        "run_seq",
        "dpd_url",
        "pm_update_date",
        "fetch_status",
        "checked_on",
        "n_rows",
    )


DEDUPE_OBSERVATIONS_SQL = f"""
SELECT drug_code, run_seq, dpd_url, pm_update_date, fetch_status, checked_on,
       count(*) OVER (PARTITION BY drug_code, run_seq) AS n_rows
FROM (SELECT * REPLACE ({CODE} AS drug_code) FROM observations)
WHERE drug_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY drug_code, run_seq
    ORDER BY pm_update_date DESC NULLS FIRST, fetch_status, dpd_url, checked_on) = 1
"""


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a list of network errors for each run that has any, and read the lists back."""
    store = Store.scratch(spark)
    runs = get_run_numbers(Dataset(spark, data_dir).observations)
    report_errors(store, _load_statuses(spark, data_dir), runs)
    return store.errors.read()


ERROR_REPORT_SQL = f"""
SELECT run_seq, drug_code, fetch_status FROM ({DEDUPE_OBSERVATIONS_SQL}) WHERE {IS_ERROR}
"""


def overdue_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched codes with no date observed in over 14 days, where revisions would be missed."""
    data = Dataset(spark, data_dir)
    return code_reports.overdue_codes(data.watchlist, data.observations)


OVERDUE_CODES_SQL = f"""
WITH kept AS ({DEDUPE_OBSERVATIONS_SQL}), dated AS (
    SELECT drug_code, max(checked_on) FILTER (pm_update_date IS NOT NULL) AS last_dated_on
    FROM ({WATCHLIST_LOAD_SQL}) LEFT JOIN kept USING (drug_code) GROUP BY drug_code
)
SELECT *, CAST((SELECT max(checked_on) FROM observations) - last_dated_on AS INT) AS days_since,
       (SELECT count(*) FROM kept WHERE kept.drug_code = dated.drug_code
        AND (last_dated_on IS NULL OR checked_on > last_dated_on)) AS undated_checks
FROM dated WHERE days_since IS NULL OR days_since > 14
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive fetch failures per code and flag ongoing ones."""
    return code_reports.failure_streaks(_load_statuses(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY drug_code ORDER BY run_seq DESC) AS from_end
    FROM ({DEDUPE_OBSERVATIONS_SQL})
), failing AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY drug_code ORDER BY run_seq DESC) AS streak
    FROM numbered WHERE {IS_ERROR} OR starts_with(fetch_status, 'HTTP_')
)
SELECT drug_code, min(run_seq) AS first_run_seq, max(run_seq) AS last_run_seq,
       count(*) AS n_checks, streak = 0 AS is_open
FROM failing GROUP BY drug_code, streak HAVING count(*) >= 3
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch status transitions between consecutive checks of the same code."""
    return code_reports.status_transitions(_load_statuses(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH kept AS ({DEDUPE_OBSERVATIONS_SQL})
SELECT a.fetch_status AS from_status, b.fetch_status AS to_status, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY a.fetch_status) AS share
FROM kept a ASOF JOIN kept b ON a.drug_code = b.drug_code AND a.run_seq < b.run_seq
GROUP BY a.fetch_status, b.fetch_status
"""


def run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error rate and flag high outliers, where changes may have been missed."""
    return run_reports.run_anomalies(_load_statuses(spark, data_dir))


RUN_ANOMALIES_SQL = f"""
WITH rates AS (
    SELECT run_seq, count(*) AS checked, count(*) FILTER ({IS_ERROR}) AS errors,
           errors / checked AS error_rate
    FROM ({DEDUPE_OBSERVATIONS_SQL}) GROUP BY run_seq
), centred AS (SELECT *, (SELECT median(error_rate) FROM rates) AS usual_rate FROM rates)
SELECT *, error_rate - usual_rate
          > 4.4478 * (SELECT median(abs(error_rate - usual_rate)) FROM centred) AS is_anomaly
FROM centred
"""


def approx_codes_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct codes with a date, per run and cumulatively."""
    return run_reports.estimate_distinct_dated_codes(
        Dataset(spark, data_dir).observations
    )


# Exact counts to compare with the estimates.
CODES_DATED_SQL = f"""
WITH dated AS (
    SELECT run_seq, {CODE} AS code FROM observations
    WHERE code IS NOT NULL AND pm_update_date IS NOT NULL
)
SELECT run_seq, count(*) AS n_rows, count(DISTINCT code) AS codes_in_run,
       (SELECT count(DISTINCT code) FROM dated d WHERE d.run_seq <= dated.run_seq) AS codes_so_far
FROM dated GROUP BY run_seq
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 checks per run and status for manual review."""
    return run_reports.sample_for_review(_load_statuses(spark, data_dir))


# The sorted codes in each sampling stratum.
STRATA_SQL = f"""
SELECT run_seq, fetch_status, list(drug_code ORDER BY drug_code) AS codes
FROM ({DEDUPE_OBSERVATIONS_SQL}) GROUP BY run_seq, fetch_status
"""
