"""Validate approximate aggregations and sampling against exact results."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, floor, lit, rand

from changewatch.operators.run_reports import (
    estimate_distinct_dated_codes,
    sample_for_review,
)
from changewatch.queries import checks, fetches
from tests.builders import A, rows
from tests.comparison import run_sql, get_sample_dir
from tests.messy_tables import write_messy_tables


@pytest.fixture(params=["sample", "messy"])
def folder(request, tmp_path):
    return (
        get_sample_dir("sf0.1")
        if request.param == "sample"
        else write_messy_tables(tmp_path, 5)
    )


def fetch_exact_rows(sql, data_dir):
    return sorted(
        tuple(record.values()) for record in run_sql(sql, data_dir).to_pylist()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimates = rows(checks.approx_codes_checked(spark, folder))
    for estimate, exact in zip(
        estimates, fetch_exact_rows(checks.CODES_DATED_SQL, folder), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_distinct_counts_stay_accurate_at_high_cardinality(spark):
    df = spark.range(3_000_000).select(
        (col("id") % 2_000_000).cast("string").alias("drug_code"),
        floor(col("id") / 1_500_000).alias("run_seq"),
        lit(A).alias("pm_update_date"),
    )
    estimates = rows(
        estimate_distinct_dated_codes(df), "run_seq", "codes_in_run", "codes_so_far"
    )
    assert estimates[1] == pytest.approx((1, 1_500_000, 2_000_000), rel=0.03)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    latencies = {
        (run, kind): values
        for run, kind, values in fetch_exact_rows(fetches.RESPONSE_TIMES_SQL, folder)
    }
    for run, kind, n, *estimates in rows(
        fetches.approx_latency_quantiles(spark, folder)
    ):
        values = latencies.pop((run, kind))
        assert n == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            rank = values.index(estimate)
            assert rank <= (quantile + 0.005) * n + 1
            assert rank + values.count(estimate) >= (quantile - 0.005) * n - 1
    assert not latencies


def test_sample_takes_up_to_twenty_per_stratum_without_bias(spark, folder):
    strata = {
        (run, status): codes
        for run, status, codes in fetch_exact_rows(checks.STRATA_SQL, folder)
    }
    samples, relative_ranks = defaultdict(dict), []
    for run, status, pick_no, code, size in rows(checks.review_sample(spark, folder)):
        assert size == len(strata[run, status])
        samples[run, status][code] = pick_no
        relative_ranks.append((strata[run, status].index(code) + 0.5) / size)
    for stratum, codes in strata.items():
        assert list(samples[stratum].values()) == list(
            range(1, min(20, len(codes)) + 1)
        )
    assert mean(relative_ranks) == pytest.approx(0.5, abs=0.02)


def test_sample_depends_on_seed_and_stratum_but_not_row_order(spark):
    df = spark.range(2000).select(
        (col("id") % 2).alias("run_seq"),
        lit("OK").alias("fetch_status"),
        floor(col("id") / 2).cast("string").alias("drug_code"),
    )
    sample = rows(sample_for_review(df))
    assert rows(sample_for_review(df.orderBy(rand(1)).repartition(5))) == sample
    assert rows(sample_for_review(df, seed=1)) != sample
    assert len({code for *_, code, _ in sample}) > 35
