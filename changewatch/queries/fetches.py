"""Queries that ingest request attempts and report on registry availability and performance."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import fetch_reports
from changewatch.plans.ingest import ingest_responses
from changewatch.queries.sql_terms import IS_PAGE, IS_RETRYABLE, IS_TIMEOUT
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store


def response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses into a table partitioned by run and return row counts by outcome."""
    return ingest_responses(Store.scratch(spark), Dataset(spark, data_dir).responses)


RESPONSE_INGEST_SQL = """
WITH copies AS (
    SELECT response_id, run_seq, body, count(*) AS n,
           attempt BETWEEN 1 AND 6 AND (http_status IS NOT NULL OR error_kind IS NOT NULL) AS good
    FROM responses GROUP BY ALL
)
SELECT run_seq, CAST(sum(n) AS BIGINT) AS n_read, CAST(sum(n - 1) AS BIGINT) AS n_repeated,
       count(*) FILTER (NOT good) AS n_rejected, count(*) FILTER (good) AS n_stored,
       count(body) FILTER (good) AS n_bodies,
       CAST(coalesce(sum(strlen(body)) FILTER (good), 0) AS BIGINT) AS body_bytes
FROM copies GROUP BY run_seq
"""


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages fetched and backoff time per run and attempt, to tune the retry limit."""
    return fetch_reports.retry_yield(Dataset(spark, data_dir).responses)


RETRY_YIELD_SQL = f"""
SELECT run_seq, attempt, count(*) AS n_requests, count(*) FILTER ({IS_RETRYABLE}) AS n_retryable,
       count(*) FILTER ({IS_PAGE}) AS n_pages,
       CAST(coalesce(sum(elapsed_ms), 0) AS BIGINT) AS elapsed_ms,
       CAST(sum(CASE WHEN attempt NOT BETWEEN 1 AND 5 THEN 0
                     WHEN {IS_TIMEOUT} THEN 5 * attempt
                     WHEN {IS_RETRYABLE} THEN 4 * attempt ELSE 0 END) AS BIGINT) AS wait_seconds
FROM (SELECT DISTINCT * FROM responses)
GROUP BY run_seq, attempt
"""


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time windows in which the registry was down or rejecting requests."""
    return fetch_reports.outage_windows(Dataset(spark, data_dir).responses)


OUTAGE_WINDOWS_SQL = f"""
WITH slotted AS (
    SELECT DISTINCT response_id, dpd_url, {IS_RETRYABLE} AS retryable,
           time_bucket(INTERVAL 5 MINUTE, fetched_at) AS slot
    FROM responses
), bad AS (
    SELECT slot, epoch(slot) - 300 * row_number() OVER (ORDER BY slot) AS stretch
    FROM slotted GROUP BY slot
    HAVING count(*) >= 5 AND 10 * count(*) FILTER (retryable) >= 7 * count(*)
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS n_responses,
       count(*) FILTER (retryable) AS n_retryable,
       count(DISTINCT dpd_url) FILTER (retryable) AS n_urls
FROM slotted JOIN bad USING (slot)
GROUP BY stretch
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles per run and response type, to tune timeouts."""
    return fetch_reports.latency_quantiles(Dataset(spark, data_dir).responses)


# The sorted response times whose quantiles are estimated.
RESPONSE_TIMES_SQL = f"""
SELECT run_seq, if({IS_RETRYABLE}, 'retryable', if({IS_PAGE}, 'page', 'other')) AS answer_kind,
       list(elapsed_ms ORDER BY elapsed_ms) AS times
FROM (SELECT DISTINCT * FROM responses)
WHERE elapsed_ms IS NOT NULL
GROUP BY run_seq, answer_kind
"""


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for over 2% of a run's requests and so risk triggering a block."""
    return fetch_reports.hot_urls(Dataset(spark, data_dir).responses)


APPROX_HOT_URLS_SQL = """
SELECT run_seq, dpd_url, count(DISTINCT response_id) AS est_requests,
       CAST(sum(count(DISTINCT response_id)) OVER (PARTITION BY run_seq) AS BIGINT) AS run_requests
FROM responses
GROUP BY run_seq, dpd_url
QUALIFY 50 * est_requests > run_requests
"""
