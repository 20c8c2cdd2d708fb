"""Reports on codes that need attention. Per-code windows use checks (one row per code and run)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lead,
    when,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.statuses import is_failure
from changewatch.operators.checks import dedupe_observations
from changewatch.operators.scaling import salted_join
from changewatch.operators.watchlist import clean_codes, get_watched_codes

FIVE_YEARS_IN_DAYS = 1826


def _code_run_window() -> WindowSpec:
    return Window.partitionBy("drug_code").orderBy("run_seq")


def overdue_codes(
    watchlist: DataFrame, observations: DataFrame, max_days: int = 14
) -> DataFrame:
    """Return watched codes with no date extracted within ``max_days`` of the latest observation."""
    as_of_date = observations.select(F.max("checked_on")).scalar()
    extracted_on = when(isnotnull("pm_update_date"), col("checked_on"))
    last_dated_on = col("last_dated_on")
    is_after_last_dated = last_dated_on.isNull() | (col("checked_on") > last_dated_on)
    freshness = (
        dedupe_observations(observations, ["checked_on"])
        .withColumn(
            "last_dated_on", F.max(extracted_on).over(Window.partitionBy("drug_code"))
        )
        .groupBy("drug_code", last_dated_on)
        .agg(count_if(is_after_last_dated).alias("undated_checks"))
    )
    return (
        get_watched_codes(watchlist)
        .join(freshness, "drug_code", "left")
        .withColumn("days_since", datediff(as_of_date, last_dated_on))
        .filter(last_dated_on.isNull() | (col("days_since") > max_days))
        .select("drug_code", last_dated_on, "days_since", "undated_checks")
        .fillna({"undated_checks": 0})
    )


def failure_streaks(
    checks: DataFrame, rules: Rules = DEFAULT_RULES, min_checks: int = 3
) -> DataFrame:
    """Find each code's streaks of at least ``min_checks`` consecutive fetch failures."""
    return (
        checks.withColumn("failed", is_failure(col("fetch_status"), rules))
        .select(
            "drug_code",
            "run_seq",
            "failed",
            count_if(~col("failed")).over(_code_run_window()).alias("successes_before"),
            lead("run_seq").over(_code_run_window()).isNull().alias("is_last"),
        )
        .filter("failed")
        .groupBy("drug_code", "successes_before")
        .agg(
            F.min("run_seq").alias("first_run_seq"),
            F.max("run_seq").alias("last_run_seq"),
            count("*").alias("n_checks"),
            bool_or("is_last").alias("is_open"),
        )
        .filter(col("n_checks") >= min_checks)
        .drop("successes_before")
    )


def status_transitions(checks: DataFrame) -> DataFrame:
    """Compute status transition counts and rates between consecutive checks of the same code."""
    from_status_total = F.sum("n_pairs").over(Window.partitionBy("from_status"))
    return (
        checks.select(
            col("fetch_status").alias("from_status"),
            lead("fetch_status").over(_code_run_window()).alias("to_status"),
        )
        .filter(isnotnull("to_status"))
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("n_pairs"))
        .withColumn("share", col("n_pairs") / from_status_total)
    )


def stale_by_team(
    watchlist: DataFrame,
    previous: DataFrame,
    calendar: DataFrame,
    max_days: int = FIVE_YEARS_IN_DAYS,
) -> DataFrame:
    """Count each team's watched codes whose date is unknown or stale as of the latest run."""
    as_of_date = calendar.select(F.max("run_date")).scalar()
    subscriptions = clean_codes(watchlist.filter(isnotnull("team_id")))
    date = col("pm_update_date_old")
    subscription_dates = salted_join(
        subscriptions.select("drug_code", "team_id").distinct(),
        previous.select("drug_code", date),
        "drug_code",
        "left",
    )
    return (
        subscription_dates.withColumn("age_days", datediff(as_of_date, date))
        .groupBy("team_id")
        .agg(
            count("*").alias("n_codes"),
            count_if(date.isNull()).alias("n_unknown"),
            count_if(col("age_days") > max_days).alias("n_stale"),
            F.min(date).alias("oldest_date"),
        )
    )
