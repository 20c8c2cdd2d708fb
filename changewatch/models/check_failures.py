"""Predict which checks will fail with a network error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    floor,
    log,
    sort_array,
    when,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.statuses import is_error, is_failure
from changewatch.models.logistic import fit_probability
from changewatch.operators.checks import dedupe_observations
from changewatch.operators.watchlist import clean_codes
from changewatch.sources.scratch import materialize

FEATURES = ("error_rate", "recent_failure")

# Pseudo-counts that smooth the error rate of drug codes with little history.
_PRIOR_ERRORS, _PRIOR_CHECKS = 0.3, 6


def score_checks(
    observations: DataFrame, rules: Rules = DEFAULT_RULES, held_out_runs: int = 5
) -> DataFrame:
    """Return the predicted error probability and actual outcome of each check in the latest runs.

    Runs are grouped into blocks of ``held_out_runs``, counting back from the latest. Features use
    only the same drug code's checks in earlier blocks, so the forecast horizon is the same in
    training and scoring, and held-out checks cannot leak into the scores.
    """
    run_seqs_desc = sort_array(collect_set("run_seq"), asc=False)
    runs = clean_codes(observations).select(run_seqs_desc).scalar()
    status = col("fetch_status")
    runs_ago = col("runs_ago")
    block = col("block")
    history_window = (
        Window.partitionBy("drug_code")
        .orderBy(-block)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    n_errors = count_if(is_error(status, rules)).over(history_window) + _PRIOR_ERRORS
    n_checks = count("*").over(history_window) + _PRIOR_CHECKS
    last_check = F.min(runs_ago).over(history_window)
    last_failure = F.min(when(is_failure(status, rules), runs_ago)).over(history_window)
    recency = when(last_failure == last_check, 1 / (last_check - runs_ago)).otherwise(0)
    examples = materialize(
        dedupe_observations(observations, ["fetch_status"])
        .withColumn("runs_ago", array_position(runs, col("run_seq")) - 1)
        .withColumn("block", floor(runs_ago / held_out_runs))
        .select(
            "run_seq",
            "drug_code",
            block,
            is_error(status, rules).cast("int").alias("is_error"),
            log(n_errors / n_checks).alias("error_rate"),
            recency.alias("recent_failure"),
        ),
        "check-features",
    )
    probability = fit_probability(examples.filter(block > 0), FEATURES, "is_error")
    test_examples = examples.filter(block == 0)
    return test_examples.select(
        "run_seq", "drug_code", "is_error", probability.alias("p_error")
    )
