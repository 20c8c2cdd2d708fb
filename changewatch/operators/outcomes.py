"""Resolve request attempts to one status and one date per page and run.

Page bodies make up most of the data. Each is reduced to a few bytes in the task that reads it, and
the terminal attempt is selected with map-side partial aggregation. Bodies are therefore never
shuffled, and even a hot URL contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, struct, when

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.dates import parse_date
from changewatch.functions.statuses import (
    FAILED,
    attempt_date_text,
    attempt_status,
    is_planned_attempt,
    is_retryable,
)
from changewatch.operators.responses import with_lowercase_body


def _with_decision(
    responses: DataFrame, rules: Rules, **extra_cols: Column
) -> DataFrame:
    """Add ``decision``: the outcome if the check ends at this attempt, or null if not terminal.

    Decisions sort by attempt and response id, so the minimum is the check's outcome.
    """
    is_terminal = is_planned_attempt(rules) & ~is_retryable(rules)
    date_text = col("date_text")
    decision = struct(
        "attempt",
        "response_id",
        attempt_status(date_text, rules).alias("fetch_status"),
        parse_date(date_text).alias("pm_update_date"),
        *[expr.alias(name) for name, expr in extra_cols.items()],
    )
    return (
        with_lowercase_body(responses)
        .withColumn("date_text", when(is_terminal, attempt_date_text(rules)))
        .withColumn("decision", when(is_terminal, decision))
    )


def resolve_attempts(
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ("run_seq", "dpd_url"),
    **extra_cols: Column,
) -> DataFrame:
    """Resolve each request to the outcome of its first non-retryable attempt.

    Returns the keys, ``response_id``, ``attempt``, ``fetch_status`` and ``pm_update_date``, plus
    ``extra_cols``, which are evaluated on the selected response and may reference ``lowered``. A
    request with no terminal attempt is marked ``FAILED``.
    """
    grouped = _with_decision(responses, rules, **extra_cols).groupBy(*keys)
    fields = ["response_id", "attempt", "fetch_status", "pm_update_date", *extra_cols]
    return (
        grouped.agg(F.min("decision").alias("decision"))
        .select(*keys, *[f"decision.{name}" for name in fields])
        .fillna({"fetch_status": FAILED})
    )


def merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge partial outcomes from separate batches of attempts into one per run and URL."""
    keys = ["run_seq", "dpd_url"]
    order_cols = ["attempt", "response_id"]
    value_cols = [name for name in outcomes.columns if name not in keys + order_cols]
    candidate = struct(isnull("attempt").alias("undecided"), *order_cols, *value_cols)
    merged = outcomes.groupBy(keys).agg(F.min(candidate).alias("best"))
    return merged.select(*keys, "best.*").select(outcomes.columns)


def newest_outcomes(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each URL's outcome from the latest run that requested it.

    This is a single ``min`` aggregate, unaffected by row order or duplicates, so it runs unchanged
    on a stream with one small state row per URL.
    """
    candidate = struct(
        bitwise_not("run_seq").alias("newest_first"),
        isnull("decision").alias("undecided"),
        "run_seq",
        "decision",
    )
    fields = [
        f"best.decision.{name}"
        for name in ("attempt", "fetch_status", "pm_update_date")
    ]
    return (
        _with_decision(responses, rules)
        .groupBy("dpd_url")
        .agg(F.min(candidate).alias("best"))
        .select("dpd_url", "best.run_seq", *fields)
        .fillna({"fetch_status": FAILED})
    )
