"""Queries over the watchlist."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators.watchlist import (
    compute_code_coverage,
    build_request_list,
    with_page_code,
)
from changewatch.queries.sql_terms import CODE, CODE_IN_URL, URL_PREFIX
from changewatch.sources.inputs import Dataset, read_watchlist


def watchlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request list: one row per watched code, with its URL and watchlist row count."""
    return build_request_list(
        read_watchlist(spark, Dataset(spark, data_dir).watchlist_paths)
    )


WATCHLIST_LOAD_SQL = f"""
SELECT drug_code, '{URL_PREFIX}' || drug_code AS dpd_url, count(*) AS n_rows
FROM (SELECT {CODE} AS drug_code FROM watchlist)
WHERE drug_code IS NOT NULL
GROUP BY drug_code
"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which inputs contain each code, to find unchecked, unlogged or unwatched codes."""
    dataset = Dataset(spark, data_dir)
    return compute_code_coverage(
        is_watched=dataset.watchlist,
        is_logged=dataset.change_log,
        is_observed=dataset.observations,
        is_fetched=with_page_code(dataset.responses),
    )


WATCHLIST_COVERAGE_SQL = f"""
SELECT drug_code, bool_or(source = 1) AS is_watched, bool_or(source = 2) AS is_logged,
       bool_or(source = 3) AS is_observed, bool_or(source = 4) AS is_fetched
FROM (SELECT {CODE} AS drug_code, 1 AS source FROM watchlist
      UNION ALL SELECT {CODE}, 2 FROM change_log
      UNION ALL SELECT {CODE}, 3 FROM observations
      UNION ALL SELECT {CODE_IN_URL}, 4 FROM responses)
WHERE drug_code IS NOT NULL
GROUP BY drug_code
"""
