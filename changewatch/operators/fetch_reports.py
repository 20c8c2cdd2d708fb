"""Registry health and retry cost metrics, computed from request attempts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    percentile_approx,
    row_number,
    when,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.dates import slot_start
from changewatch.functions.statuses import (
    classify_response,
    is_page,
    is_retryable,
    retry_delay_seconds,
)
from changewatch.operators.responses import deduplicate_responses


def retry_yield(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate request counts, page counts and time spent per run and attempt."""
    attempts = deduplicate_responses(
        responses,
        "run_seq",
        "attempt",
        elapsed_ms=coalesce("elapsed_ms", lit(0)),
        retryable=is_retryable(rules),
        page=is_page(),
        pause=retry_delay_seconds(rules),
    )
    return attempts.groupBy("run_seq", "attempt").agg(
        count("*").alias("n_requests"),
        count_if("retryable").alias("n_retryable"),
        count_if("page").alias("n_pages"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        F.sum("pause").alias("wait_seconds"),
    )


def outage_windows(
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    slot_minutes: int = 5,
    min_responses: int = 5,
    min_percent: int = 70,
) -> DataFrame:
    """Find outages: consecutive time slots in which most responses were retryable.

    The window functions process one row per unhealthy slot, regardless of request volume.
    """
    slot = col("slot")
    duration = make_dt_interval(mins=lit(slot_minutes))
    slotted = responses.withColumn("slot", slot_start(col("fetched_at"), slot_minutes))
    n_responses = col("n_responses")
    n_retryable = col("n_retryable")
    slot_window = Window.orderBy(slot)
    is_consecutive = (lag(slot).over(slot_window) + duration).eqNullSafe(slot)
    unhealthy_slots = (
        deduplicate_responses(slotted, "slot", retryable=is_retryable(rules))
        .groupBy(slot)
        .agg(
            count("*").alias("n_responses"), count_if("retryable").alias("n_retryable")
        )
        .filter(
            (n_responses >= min_responses)
            & (n_retryable * 100 >= n_responses * min_percent)
        )
        .withColumn("opens", when(~is_consecutive, slot))
        .withColumn("started_at", F.max("opens").over(slot_window))
    )
    outage_window = Window.partitionBy("started_at")
    metrics = {
        "ended_at": F.max(slot).over(outage_window) + duration,
        "n_responses": F.sum(n_responses).over(outage_window),
        "n_retryable": F.sum(n_retryable).over(outage_window),
    }
    retryable_urls = (
        slotted.filter(is_retryable(rules)).select(slot, "dpd_url").distinct()
    )
    return (
        retryable_urls.join(unhealthy_slots.withColumns(metrics), "slot")
        .groupBy("started_at", *metrics)
        .agg(count_distinct("dpd_url").alias("n_urls"))
    )


def latency_quantiles(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate p50, p95 and p99 response latency, with a relative rank error of 1/10,000."""
    percents = (50, 95, 99)
    quantiles = percentile_approx("elapsed_ms", [p / 100 for p in percents], 10_000)
    with_latency = responses.filter(isnotnull("elapsed_ms"))
    return (
        deduplicate_responses(
            with_latency, "run_seq", "elapsed_ms", answer_kind=classify_response(rules)
        )
        .groupBy("run_seq", "answer_kind")
        .agg(
            count("*").alias("n_responses"),
            *[
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percents)
            ],
        )
    )


def hot_urls(responses: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the URLs that account for more than ``min_share`` of a run's requests.

    Deduplication already shuffles the response ids. After that, an exact count costs little more
    than a sketch, so ``est_requests`` is exact.
    """
    totals = deduplicate_responses(responses, "run_seq").groupBy("run_seq").count()
    # Fewer than 1 / min_share URLs can exceed that share, so each task shuffles only its top URLs.
    rank = row_number().over(
        Window.partitionBy("run_seq").orderBy(desc("est_requests"))
    )
    return (
        deduplicate_responses(responses, "run_seq", "dpd_url")
        .groupBy("run_seq", "dpd_url")
        .agg(count("*").alias("est_requests"))
        .withColumn("place", rank)
        .filter(col("place") <= math.ceil(1 / min_share))
        .drop("place")
        .join(totals.withColumnRenamed("count", "run_requests"), "run_seq")
        .filter(col("est_requests") > min_share * col("run_requests"))
    )


def counted_requests(
    responses: DataFrame, rules: Rules = DEFAULT_RULES, window_minutes: int = 15
) -> DataFrame:
    """Project responses to the columns needed by :func:`window_figures`."""
    return responses.select(
        "response_id",
        slot_start(col("fetched_at"), window_minutes).alias("window_start"),
        classify_response(rules).alias("answer_kind"),
        "elapsed_ms",
        col("fetched_at").cast("date").alias("fetched_on"),
    )


def window_figures(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`counted_requests` into counts and max latency per window."""
    response_kind = col("answer_kind")
    return requests.groupBy("window_start").agg(
        count("*").alias("n_responses"),
        count_if(response_kind == "page").alias("n_pages"),
        count_if(response_kind == "retryable").alias("n_retryable"),
        count_if(response_kind == "other").alias("n_other"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
