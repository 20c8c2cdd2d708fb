"""Queries that train models on the tables and return predictions alongside their targets."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.models.check_failures import score_checks
from changewatch.models.false_dates import score_pages
from changewatch.models.layouts import cluster_layouts
from changewatch.models.revision_risk import score_codes
from changewatch.models.rule_learning import propose_rules
from changewatch.queries.checks import DEDUPE_OBSERVATIONS_SQL
from changewatch.queries.history import TIMELINE_SQL, history_scan
from changewatch.queries.sql_terms import IS_ERROR
from changewatch.sources.inputs import Dataset


def false_date_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page's extracted date is genuine in the latest two runs."""
    data = Dataset(spark, data_dir)
    return score_pages(data.responses, data.page_reviews)


# The held-out pages and their labels.
HELD_OUT_LABELS_SQL = """
WITH labels AS (
    SELECT response_id, first(is_genuine ORDER BY reviewed_at DESC, is_genuine DESC) AS label
    FROM page_reviews WHERE is_genuine IN (0, 1) GROUP BY response_id
)
SELECT DISTINCT response_id, label FROM responses LEFT JOIN labels USING (response_id)
WHERE http_status = 200
  AND run_seq IN (SELECT DISTINCT run_seq FROM responses ORDER BY run_seq DESC LIMIT 2)
"""


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each code's probability of a revision within 180 days, to prioritize requests."""
    return score_codes(history_scan(spark, data_dir))


# The held-out codes and whether each was revised.
HELD_OUT_REVISIONS_SQL = f"""
SELECT drug_code, CAST(bool_or(is_revision AND detected_on > cutoff) AS INT) AS was_revised
FROM (SELECT *, max(detected_on) OVER () - 180 AS cutoff FROM ({TIMELINE_SQL}))
GROUP BY drug_code HAVING bool_or(detected_on <= cutoff)
"""


def check_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a network error for each check in the latest five runs."""
    return score_checks(Dataset(spark, data_dir).observations)


# The held-out checks and whether each ended in an error.
HELD_OUT_ERRORS_SQL = f"""
SELECT run_seq, drug_code, CAST({IS_ERROR} AS INT) AS is_error FROM ({DEDUPE_OBSERVATIONS_SQL})
QUALIFY dense_rank() OVER (ORDER BY run_seq DESC) <= 5
"""


def page_layout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster captured pages by layout and report each cluster's extraction failure rate."""
    return cluster_layouts(Dataset(spark, data_dir).responses)


def extraction_rule_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a rule set from reviewed pages and compare its accuracy with the existing rule sets."""
    data = Dataset(spark, data_dir)
    corrections = data.review_corrections if data.has("review_corrections") else None
    return propose_rules(
        data.responses,
        data.page_reviews,
        data.extraction_rules,
        corrections=corrections,
    )
