"""Data quality checks for problems that comparing extracted dates alone would miss.

Windows partitioned by URL operate on outcomes, so each partition has one row per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    try_divide,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.pages import extract_first_document_link, has_notice
from changewatch.functions.statuses import NO_E_PM, NOT_FOUND, OK, OK_FALLBACK
from changewatch.operators.outcomes import resolve_attempts


def _previous_run_value(col_name: str) -> Column:
    return lag(col_name).over(Window.partitionBy("dpd_url").orderBy("run_seq"))


def suspect_dates(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return outcomes whose date may be incorrect, with a flag column for each reason."""
    outcomes = resolve_attempts(
        responses,
        rules,
        has_notice=has_notice(col("lowered"), rules),
        fetched_on=col("fetched_at").cast("date"),
    )
    status = col("fetch_status")
    date = col("pm_update_date")
    quality_flags = {
        "from_fallback": status == OK_FALLBACK,
        "despite_notice": col("has_notice"),
        "is_impossible": date.isNull(),
        "in_future": date.isNotNull() & (date > col("fetched_on")),
    }
    return (
        outcomes.filter(status.isin(OK, OK_FALLBACK))
        .withColumns(quality_flags)
        .filter(greatest(*quality_flags))
        .select("run_seq", "dpd_url", date, *quality_flags)
    )


def silent_document_changes(
    responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find consecutive ``OK`` outcomes of a URL with the same date but different document links."""
    outcomes = resolve_attempts(
        responses, rules, link=extract_first_document_link(col("body"))
    )
    date = col("pm_update_date")
    link = col("link")
    return (
        outcomes.filter(
            (col("fetch_status") == OK) & date.isNotNull() & link.isNotNull()
        )
        .select(
            "dpd_url",
            "run_seq",
            _previous_run_value("run_seq").alias("previous_run_seq"),
            date,
            _previous_run_value("link").alias("link_before"),
            link.alias("link_after"),
            _previous_run_value("pm_update_date").alias("date_before"),
        )
        .filter(
            (date == col("date_before")) & (col("link_before") != col("link_after"))
        )
        .drop("date_before")
    )


def extraction_regressions(
    responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count, per run, the pages that lost, gained or changed their date since their last fetch."""
    before = col("date_before")
    after = col("pm_update_date")
    n_lost = count_if(before.isNotNull() & after.isNull())
    return (
        resolve_attempts(responses, rules)
        .filter(col("fetch_status").isin(OK, NO_E_PM, NOT_FOUND))
        .withColumn("previous_run_seq", _previous_run_value("run_seq"))
        .withColumn("date_before", _previous_run_value("pm_update_date"))
        .filter(isnotnull("previous_run_seq"))
        .groupBy("run_seq")
        .agg(
            count("*").alias("n_compared"),
            n_lost.alias("n_lost"),
            count_if(before.isNull() & after.isNotNull()).alias("n_gained"),
            count_if(before != after).alias("n_changed"),
            try_divide(n_lost, count(before)).alias("lost_share"),
        )
    )
