"""Build checks, one row per code and run, from captured pages or delivered observations.

All downstream windows partitioned by code rely on this grain: a code has at most one check per
run, regardless of how many input rows it has.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.functions.codes import page_url
from changewatch.functions.statuses import (
    FAILED,
    is_planned_attempt,
    is_retryable,
    retry_delay_seconds,
)
from changewatch.operators.outcomes import resolve_attempts
from changewatch.operators.runs import lookup_run_date, explode_runs, filter_by_runs
from changewatch.operators.watchlist import (
    clean_codes,
    get_watched_codes,
    with_page_code,
)

# Ties between observations with the selected date are broken by these columns, ascending.
TIE_BREAKER_COLUMNS = ("fetch_status", "dpd_url", "checked_on")


def outcomes_by_code(
    responses: DataFrame,
    runs: Sequence[Run],
    rules: Rules = DEFAULT_RULES,
    **extra_columns: Column,
) -> DataFrame:
    """Return the runs' product page outcomes, keyed by the URL's code for a shorter key."""
    # For a single run the code is the full key, so watchlist, outcomes and history are each
    # shuffled once and end up co-partitioned.
    keys = ["drug_code"] if len(runs) == 1 else ["drug_code", "run_seq"]
    return resolve_attempts(
        with_page_code(filter_by_runs(responses, runs), rules),
        rules,
        keys,
        **extra_columns,
    )


def join_outcomes(
    watchlist: DataFrame, outcomes: DataFrame, runs: Sequence[Run]
) -> DataFrame:
    """Left join outcomes onto every pair of watched code and run, dropping unmatched outcomes."""
    expected_checks = get_watched_codes(watchlist).select(
        "drug_code", explode_runs(runs)
    )
    join_keys = [name for name in ("drug_code", "run_seq") if name in outcomes.columns]
    return expected_checks.join(outcomes, join_keys, "left")


def to_checks(
    joined_outcomes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Convert :func:`join_outcomes` rows to checks, marking missing outcomes as ``FAILED``."""
    return joined_outcomes.select(
        "run_seq",
        "drug_code",
        page_url(col("drug_code"), rules).alias("dpd_url"),
        "pm_update_date",
        coalesce("fetch_status", lit(FAILED)).alias("fetch_status"),
        "checked_on",
        *extra_columns,
    )


def check_pages(
    watchlist: DataFrame,
    responses: DataFrame,
    runs: Sequence[Run],
    rules: Rules = DEFAULT_RULES,
    **extra_columns: Column,
) -> DataFrame:
    """Build a check per watched code and run, with ``extra_columns`` from the selected response."""
    outcomes = outcomes_by_code(responses, runs, rules, **extra_columns)
    return to_checks(join_outcomes(watchlist, outcomes, runs), rules, extra_columns)


def requested_checks(
    watchlist: DataFrame,
    responses: DataFrame,
    runs: Sequence[Run],
    rules: Rules = DEFAULT_RULES,
    **extra_columns: Column,
) -> DataFrame:
    """Return the :func:`check_pages` rows whose page was requested, with their ``response_id``.

    Only these can produce a change, and computing them avoids a cross join of watchlist and runs.
    """
    requested = with_page_code(filter_by_runs(responses, runs), rules)
    outcomes = resolve_attempts(
        requested, rules, ["drug_code", "run_seq"], **extra_columns
    )
    watched = outcomes.join(get_watched_codes(watchlist), "drug_code", "left_semi")
    with_check_date = watched.withColumn("checked_on", lookup_run_date(runs))
    return to_checks(with_check_date, rules, ["response_id", *extra_columns])


def pending_requests(
    watchlist: DataFrame,
    responses: DataFrame,
    runs: Sequence[Run],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the runs' queue of pending fetch attempts, which is empty once a run is complete.

    A watched page is pending while all responses so far are retryable and the fallback attempt has
    not been made. ``not_before`` is the end of the retry delay after the last attempt, if any.
    """
    retry_offset_ms = (
        coalesce("elapsed_ms", lit(0)).cast("bigint")
        + retry_delay_seconds(rules) * 1000
    )
    retry_at = col("fetched_at") + expr("INTERVAL 1 MILLISECOND") * retry_offset_ms
    retry_state = (
        with_page_code(
            filter_by_runs(responses, runs).filter(is_planned_attempt(rules)), rules
        )
        .groupBy("drug_code", "run_seq")
        .agg(
            bool_and(is_retryable(rules)).alias("undecided"),
            F.max("attempt").alias("tried"),
            F.max(retry_at).alias("not_before"),
        )
    )
    last_attempt = col("tried")
    return (
        join_outcomes(watchlist, retry_state, runs)
        .filter(
            last_attempt.isNull()
            | (col("undecided") & (last_attempt < rules.fallback_attempt))
        )
        .select(
            "run_seq",
            "drug_code",
            page_url(col("drug_code"), rules).alias("dpd_url"),
            coalesce(last_attempt + 1, lit(1)).alias("attempt"),
            "not_before",
        )
    )


def is_late(grace_days: int = 1) -> Column:
    """Return whether an observation arrived more than ``grace_days`` after its run date."""
    return datediff(col("received_at").cast("date"), "checked_on") > grace_days


def dedupe_observations(
    observations: DataFrame, columns: Sequence[str] = TIE_BREAKER_COLUMNS
) -> DataFrame:
    """Deduplicate observations by code and run, preferring a null date, then the latest date.

    Returns ``run_seq``, ``drug_code``, ``pm_update_date``, the requested ``columns`` and
    ``n_rows``. Tie-breakers after the last requested one cannot change the result, and are neither
    read nor shuffled.
    """
    n_tie_breakers = max(
        (TIE_BREAKER_COLUMNS.index(name) + 1 for name in columns), default=0
    )
    date = col("pm_update_date")
    groups = clean_codes(observations).groupBy("run_seq", "drug_code")
    n_rows = count("*").alias("n_rows")
    if not n_tie_breakers:
        latest_date = when(bool_and(date.isNotNull()), F.max(date))
        return groups.agg(latest_date.alias("pm_update_date"), n_rows)

    # Within a struct, null sorts first.
    sort_key = struct(
        (-unix_date(date)).alias("latest_first"), *TIE_BREAKER_COLUMNS[:n_tie_breakers]
    )
    return groups.agg(F.min(sort_key).alias("kept"), n_rows).select(
        "run_seq",
        "drug_code",
        date_from_unix_date(-col("kept.latest_first")).alias("pm_update_date"),
        *[f"kept.{name}" for name in columns],
        "n_rows",
    )


def merge_feeds(
    responses: DataFrame, observations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge captured pages and observations into one date per code and run."""
    columns = ["run_seq", "drug_code", "pm_update_date"]
    page_outcomes = resolve_attempts(
        with_page_code(responses, rules), rules, columns[:2]
    )
    combined = page_outcomes.select(columns).union(observations.select(columns))
    return dedupe_observations(combined, columns=()).select(columns)
