"""Change detection: compare checks with previously recorded dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    isnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from changewatch import schemas
from changewatch.functions.dates import change_flag
from changewatch.functions.statuses import OK
from changewatch.operators.checks import dedupe_observations


def with_previous_date(checks: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each code's ``pm_update_date_old``, which is null for codes missing from ``previous``."""
    return checks.join(
        previous.select("drug_code", "pm_update_date_old"), "drug_code", "left"
    )


def flag_changes(
    checks: DataFrame, previous: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``pm_update_date_old`` and ``has_changed`` to the checks of one or more runs.

    Equivalent to applying the runs sequentially: each check is compared with the code's last
    non-null date, falling back to its ``pm_update_date_old`` in ``previous``. A failed check thus
    never clears a known date. Each ``extra_keys`` group is processed independently.
    """
    preceding_window = (
        Window.partitionBy("drug_code", *extra_keys)
        .orderBy("run_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_last_seen = checks.withColumn(
        "last_seen", last("pm_update_date", ignorenulls=True).over(preceding_window)
    )
    old_date = coalesce("last_seen", "pm_update_date_old")
    return with_previous_date(with_last_seen, previous).select(
        *checks.columns,
        old_date.alias("pm_update_date_old"),
        change_flag(col("pm_update_date"), old_date).alias("has_changed"),
    )


def snapshots_since(
    observations: DataFrame, previous: DataFrame, start_run: Column | int
) -> DataFrame:
    """Return :func:`flag_changes` rows from ``start_run`` on, reading only dates for earlier runs."""
    in_range = col("run_seq") >= start_run
    earlier = dedupe_observations(observations.filter(~in_range), columns=())
    checks = dedupe_observations(observations.filter(in_range))
    flagged = flag_changes(
        checks.unionByName(earlier, allowMissingColumns=True), previous
    )
    return flagged.filter(in_range)


def changed_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows flagged as changed."""
    return snapshots.filter(col("has_changed") == 1)


def detect_changes(
    checks: DataFrame, previous: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the changed rows of :func:`flag_changes`, dropping null dates before the shuffle."""
    dated_checks = checks.filter(col("pm_update_date").isNotNull())
    return changed_rows(flag_changes(dated_checks, previous, extra_keys))


def history_delta(snapshots: DataFrame) -> DataFrame:
    """Return one new history row per change, with its run date as ``detected_on``."""
    changes = changed_rows(snapshots).withColumnRenamed("checked_on", "detected_on")
    return changes.select(*schemas.HISTORY.names)


def confirm_changes(checks: DataFrame, previous: DataFrame) -> DataFrame:
    """Detect changes using only dates confirmed by two consecutive valid checks."""
    date = col("pm_update_date")
    valid_checks = checks.filter((col("fetch_status") == OK) & date.isNotNull())
    matches_previous = date == lag(date).over(
        Window.partitionBy("drug_code").orderBy("run_seq")
    )
    confirmed = (
        valid_checks.withColumn("agrees", matches_previous)
        .filter("agrees")
        .drop("agrees")
    )
    return detect_changes(confirmed, previous)


def classify_changes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``kind`` (first, return, forward or backward) and ``shift_days`` to detected changes.

    Every earlier date of a code is in the history or was itself a change, so detecting a return
    to one does not require scanning unflagged checks.
    """
    keys = ["drug_code", "pm_update_date"]
    new_date = col("pm_update_date")
    old_date = col("pm_update_date_old")
    is_repeat = row_number().over(Window.partitionBy(keys).orderBy("run_seq")) > 1
    history_dates = history.select(keys).distinct().withColumn("logged", lit(True))
    kind = (
        when(old_date.isNull(), "first")
        .when(col("repeats") | col("logged"), "return")
        .when(new_date > old_date, "forward")
        .otherwise("backward")
    )
    return (
        changes.withColumn("repeats", is_repeat)
        .join(history_dates, keys, "left")
        .select(
            *changes.columns,
            kind.alias("kind"),
            datediff(new_date, old_date).alias("shift_days"),
        )
    )


def history_corrections(
    stored: DataFrame, expected: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the inserts, updates and deletes that reconcile ``stored`` with ``expected``."""
    join_keys = [*extra_keys, "run_seq", "drug_code"]
    before = col("date_before")
    after = col("date_after")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        stored.select(*join_keys, col("pm_update_date").alias("date_before"))
        .join(
            expected.withColumnRenamed("pm_update_date", "date_after"),
            join_keys,
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *join_keys, action.alias("action"), before, after, "detected_on", "dpd_url"
        )
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of :func:`history_corrections` to the stored history."""
    unchanged = stored.join(corrections, ["run_seq", "drug_code"], "left_anti")
    upserts = corrections.filter(col("action") != "delete")
    upserts = upserts.withColumnRenamed("date_after", "pm_update_date")
    return upserts.select(*schemas.HISTORY.names).unionByName(unchanged)


def initial_state(previous: DataFrame) -> DataFrame:
    """Initialize the current-state table from each code's last known date."""
    return previous.select(
        "drug_code",
        col("pm_update_date_old").alias("pm_update_date"),
        "detected_on",
        lit(0).alias("n_changes"),
    ).to(schemas.CURRENT_STATE)


def merge_into_state(state: DataFrame, checks: DataFrame) -> DataFrame:
    """Upsert checks from one or more runs into the current-state table (one row per code).

    The merge is idempotent: each row stores its last run, and checks up to that run are skipped.
    The stored row is sorted before its code's checks, so both inputs are read and shuffled once.
    ``changes`` lists the history rows that the checks add, without the code column.
    """
    incoming = checks.select(
        "drug_code",
        "pm_update_date",
        col("checked_on").alias("detected_on"),
        col("fetch_status").alias("last_status"),
        col("checked_on").alias("last_checked_on"),
        col("run_seq").alias("last_run_seq"),
        "dpd_url",
    )
    stored = state.select(*schemas.CURRENT_STATE.names)
    combined = stored.unionByName(incoming, allowMissingColumns=True)

    is_check = isnull("n_changes")
    run_seq = col("last_run_seq")
    date = col("pm_update_date")
    sort_key = struct(is_check.alias("is_check"), run_seq)
    preceding_window = (
        Window.partitionBy("drug_code")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        combined.withColumn("place", sort_key)
        .withColumn("merged_up_to", F.max(run_seq).over(preceding_window))
        .filter(isnull("merged_up_to") | (run_seq > col("merged_up_to")))
        .withColumn(
            "flag",
            change_flag(date, last(date, ignorenulls=True).over(preceding_window)),
        )
    )
    date_update_order = when(~is_check | (col("flag") == 1), col("place"))
    change = struct(date, "detected_on", "dpd_url", run_seq.alias("run_seq"))
    return flagged.groupBy("drug_code").agg(
        max_by(date, date_update_order).alias("pm_update_date"),
        max_by("detected_on", date_update_order).alias("detected_on"),
        max_by("last_status", "place").alias("last_status"),
        max_by("last_checked_on", "place").alias("last_checked_on"),
        F.sum(coalesce("n_changes", "flag")).alias("n_changes"),
        F.max(run_seq).alias("last_run_seq"),
        collect_list(when(is_check & (col("flag") == 1), change)).alias("changes"),
    )
