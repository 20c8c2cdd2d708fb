"""Ingest raw deliveries into validated tables stored by run, each with a quarantine table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    grouping,
    isnotnull,
    isnull,
    lit,
    octet_length,
    translate,
    when,
)

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.statuses import is_planned_attempt
from changewatch.operators.runs import get_run_numbers
from changewatch.operators.scaling import with_bloom_filter_flag
from changewatch.operators.snapshots import (
    assign_line_ids,
    rejected_lines,
    get_valid_lines,
)
from changewatch.plans.concurrency import run_concurrently
from changewatch.sources.hand_kept import read_lines
from changewatch.sources.scratch import materialize, temporarily
from changewatch.sources.store import Store


def _rejection_reason(rules: Rules) -> Column:
    no_status_or_error = isnull("http_status") & isnull("error_kind")
    return when(~is_planned_attempt(rules), "attempt_out_of_range").when(
        no_status_or_error, "no_status_or_error"
    )


def _count_rows(responses: DataFrame) -> DataFrame:
    """Count rows per duplicate ID and per run, flagging the run totals with ``is_total``."""
    keys = ["run_seq", "response_id"]
    counts = responses.groupingSets([keys, ["run_seq"]], *keys).agg(
        F.count("*").alias("count"), (grouping("response_id") == 1).alias("is_total")
    )
    return counts.filter(col("is_total") | (col("count") > 1))


def _flag_possible_duplicates(
    responses: DataFrame, duplicate_ids: DataFrame, stored_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Flag responses that may be duplicated or already stored.

    Returns all responses with the flag added, and the subset that may be new.
    """
    if stored_ids.isEmpty():
        flagged = with_bloom_filter_flag(responses, duplicate_ids, "doubtful")
        return flagged, flagged
    stored_flags = stored_ids.withColumn("is_stored", lit(True))
    ids = (
        responses.select("response_id")
        .distinct()
        .join(stored_flags, "response_id", "left")
    )
    ids = materialize(ids, "response-ids")
    seen_ids = duplicate_ids.union(ids.filter("is_stored").select("response_id"))
    new_ids = ids.filter(isnull("is_stored")).select("response_id")
    flagged = with_bloom_filter_flag(responses, seen_ids, "doubtful")
    return flagged, with_bloom_filter_flag(flagged, new_ids, "may_be_new").filter(
        "may_be_new"
    )


def _deduplicate_responses(
    responses: DataFrame, duplicate_ids: DataFrame, stored_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated new responses, split into valid known-unique rows and exceptions.

    Duplicate and already stored responses are detected from their IDs alone. Possible matches and
    invalid responses are exceptions, and are shuffled only if they may be new. All other rows
    avoid the shuffle.
    """
    flagged, candidates = _flag_possible_duplicates(
        responses, duplicate_ids, stored_ids
    )
    may_be_duplicate = col("doubtful")
    is_unique_and_valid = ~may_be_duplicate & isnull("reason")
    exceptions = (
        candidates.filter(~is_unique_and_valid)
        # A row that is an exception only because it is invalid must not be deduplicated across runs.
        .select(
            *responses.columns, when(~may_be_duplicate, col("run_seq")).alias("own_run")
        )
        .dropDuplicates(["response_id", "own_run"])
        .join(stored_ids, "response_id", "left_anti")
    )
    return flagged.filter(is_unique_and_valid).drop("doubtful"), exceptions.drop(
        "own_run"
    )


def ingest_responses(
    store: Store, responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate new responses, store the valid ones and quarantine the invalid ones.

    Returns metrics for each run in the delivery: its row and duplicate counts, and its current
    totals in the two tables.
    """
    counts = materialize(_count_rows(responses), "response-counts")
    runs = get_run_numbers(counts)
    duplicate_ids = counts.filter("NOT is_total").select("response_id")
    validated = responses.withColumn("reason", _rejection_reason(rules))
    stored = store.responses.read(runs).union(
        store.rejected_responses.read(runs).drop("reason")
    )
    clean_responses, exceptions = _deduplicate_responses(
        validated, duplicate_ids, stored.select("response_id")
    )
    # Materialize the exceptions: both writes read them, and computing them scans all pages.
    with temporarily(exceptions, "exceptions") as staged:
        run_concurrently(
            store.spark,
            lambda: store.responses.add(
                clean_responses.unionByName(staged.filter(isnull("reason")))
            ),
            lambda: store.rejected_responses.add(staged.filter(isnotnull("reason"))),
        )

    n_rows = F.count("*")
    is_total = col("is_total")
    count = col("count")
    metrics = [
        counts.groupBy("run_seq").agg(
            F.sum(when(is_total, count)).alias("n_read"),
            F.sum(when(~is_total, count - 1)).alias("n_repeated"),
        ),
        store.rejected_responses.read(runs)
        .groupBy("run_seq")
        .agg(n_rows.alias("n_rejected")),
        store.responses.read(runs)
        .groupBy("run_seq")
        .agg(
            n_rows.alias("n_stored"),
            F.count("body").alias("n_bodies"),
            F.sum(octet_length("body")).alias("body_bytes"),
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "run_seq", "left"), metrics
    ).fillna(0)


def quarantine_lines(store: Store, lines: DataFrame, runs: Sequence[int]) -> None:
    """Quarantine the invalid snapshot lines of the given runs, skipping duplicates."""
    # The text is part of the key because a corrected file reuses the same IDs with different text.
    dedup_key = ["line_id", "line_text"]
    store.rejected_lines.add_new(
        rejected_lines(lines).dropDuplicates(dedup_key), dedup_key, runs
    )


def read_snapshot_lines(spark: SparkSession, path: str, run_seq: int) -> DataFrame:
    """Read the lines of all CSV files published by one run. Raises if any header is invalid."""
    lines = assign_line_ids(read_lines(spark, path), run_seq)
    header = translate("line_text", '\N{BYTE ORDER MARK}"\r', "")
    is_valid_header = header == ",".join(schemas.SNAPSHOT.names)
    if (
        not lines.filter(col("line_no") == 1)
        .select(bool_and(is_valid_header))
        .first()[0]
    ):
        raise ValueError(
            f"each file at {path} must start with the header {schemas.SNAPSHOT.names}"
        )
    return lines


def import_snapshots(store: Store, lines: DataFrame) -> DataFrame:
    """Archive valid lines as typed rows and quarantine invalid ones, skipping headers.

    ``lines`` must be complete for each run it contains, because those runs are overwritten.
    """
    runs = get_run_numbers(lines)
    run_concurrently(
        store.spark,
        lambda: quarantine_lines(store, lines, runs),
        lambda: store.snapshots.write_runs(get_valid_lines(lines), runs),
    )
    return store.snapshots.read()
