"""Run metrics and reports. Unpartitioned windows here process only one row per run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    median,
    row_number,
    xxhash64,
)

from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.functions.statuses import is_error
from changewatch.operators.runs import explode_runs
from changewatch.operators.watchlist import clean_codes

# Three standard deviations of a normal distribution, in median absolute deviations.
ANOMALY_SPREADS = 4.4478

# HyperLogLog sketches with 2**15 registers: 32 KB each, with a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def snapshot_count_aggregates() -> list[Column]:
    """Return aggregates that count checked codes (including failures), valid dates and changes.

    All three evaluate to 0 on empty input.
    """
    return [
        count("drug_code").alias("checked"),
        count("pm_update_date").alias("dated"),
        count_if(col("has_changed") == 1).alias("changed"),
    ]


def summarize_runs(
    snapshots: DataFrame, runs: Sequence[Run], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute summary counts for each run, with zeros for runs that have no checks."""
    placeholders = snapshots.sparkSession.range(1, numPartitions=1).select(
        explode_runs(runs)
    )
    return (
        snapshots.unionByName(
            placeholders.toDF("run_seq", "run_date"), allowMissingColumns=True
        )
        .groupBy("run_seq")
        .agg(
            F.max("run_date").alias("run_date"),
            *snapshot_count_aggregates(),
            count_if(is_error(col("fetch_status"), rules)).alias("errors"),
        )
    )


def get_network_errors(checks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the run, code and status of each check that ended in a network error."""
    errors = checks.filter(is_error(col("fetch_status"), rules))
    return errors.select("run_seq", "drug_code", "fetch_status")


def aggregate_if_nonempty(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row with ``n_rows`` and the aggregates, or no rows if the input is empty."""
    return df.agg(count("*").alias("n_rows"), *aggregates).filter(col("n_rows") > 0)


def status_breakdown(snapshots: DataFrame) -> DataFrame:
    """Compute :func:`snapshot_count_aggregates` and the share of the run, per run and status."""
    run_total = F.sum("checked").over(Window.partitionBy("run_seq"))
    counts = snapshots.groupBy("run_seq", "fetch_status").agg(
        *snapshot_count_aggregates()
    )
    return counts.withColumn("share", col("checked") / run_total)


def run_anomalies(
    checks: DataFrame,
    rules: Rules = DEFAULT_RULES,
    mad_threshold: float = ANOMALY_SPREADS,
) -> DataFrame:
    """Compute each run's error rate and flag rates far above the median.

    Uses the median and median absolute deviation (MAD), so outliers do not inflate the threshold.
    """
    window = Window.partitionBy()
    deviation = col("error_rate") - col("usual_rate")
    return (
        checks.groupBy("run_seq")
        .agg(
            count("*").alias("checked"),
            count_if(is_error(col("fetch_status"), rules)).alias("errors"),
        )
        .withColumn("error_rate", col("errors") / col("checked"))
        .withColumn("usual_rate", median("error_rate").over(window))
        .withColumn(
            "is_anomaly",
            deviation > mad_threshold * median(F.abs(deviation)).over(window),
        )
    )


def estimate_distinct_dated_codes(observations: DataFrame) -> DataFrame:
    """Estimate the number of distinct codes with a date, per run and cumulatively.

    Only one HyperLogLog sketch per run and task is shuffled, never the codes themselves.
    """
    window = Window.orderBy("run_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        clean_codes(observations.filter(isnotnull("pm_update_date")))
        .groupBy("run_seq")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("drug_code", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "run_seq",
            "n_rows",
            hll_sketch_estimate("sketch").alias("codes_in_run"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "codes_so_far"
            ),
        )
    )


def sample_for_review(
    checks: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample codes, stratified by run and status. The sample is deterministic for a given seed.

    The codes with the smallest hashes are selected. Spark applies that limit in every task before
    the shuffle, so a large stratum sends only its candidates to the window.
    """
    stratum = ["run_seq", "fetch_status"]
    sample_hash = xxhash64(lit(seed), *stratum, "drug_code")
    rank = row_number().over(
        Window.partitionBy(stratum).orderBy(sample_hash, "drug_code")
    )
    ranked = checks.select(*stratum, rank.alias("pick_no"), "drug_code")
    sizes = checks.groupBy(stratum).agg(count("*").alias("stratum_size"))
    return ranked.filter(col("pick_no") <= per_stratum).join(sizes, stratum)
