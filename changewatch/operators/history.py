"""Parse, audit and compact the change log, and look up the latest record per code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from changewatch.functions.codes import normalize_code
from changewatch.functions.dates import parse_date
from changewatch.functions.text import named_column
from changewatch.operators.watchlist import clean_codes

_DATES = ("pm_update_date", "detected_on")


def _parse_date_columns(change_log: DataFrame) -> DataFrame:
    return change_log.withColumns({name: parse_date(col(name)) for name in _DATES})


def _code_or_empty() -> Column:
    return coalesce(normalize_code(col("drug_code")), lit(""))


def parse_history(change_log: DataFrame) -> DataFrame:
    """Drop rows without a code, trim codes and parse dates. Malformed dates become null."""
    return _parse_date_columns(clean_codes(change_log))


def rows_without_code(change_log: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_history` drops, unchanged."""
    return change_log.filter(_code_or_empty() == "")


def append_history(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Append rows to the history without deduplicating. Missing columns are filled with null."""
    return history.unionByName(delta, allowMissingColumns=True)


def last_known(
    history: DataFrame, applied: DataFrame | None = None, undated_wins: bool = True
) -> DataFrame:
    """Return the latest history record per code. Its date is the baseline for the next run.

    Records are ordered by detection date, then run, then update date. An unparseable detection
    date sorts as the latest if ``undated_wins`` is true, and as the oldest otherwise. Rows in
    ``applied`` were added by runs after the log was imported, and take precedence over all of it.
    """
    records = history.withColumn("applied_run", lit(None).cast("bigint"))
    if applied is not None:
        records = append_history(
            records, applied.withColumn("applied_run", col("run_seq"))
        )
    precedence = isnull("detected_on") if undated_wins else isnotnull("detected_on")
    sort_key = struct(
        "applied_run",
        precedence.alias("precedence"),
        "detected_on",
        "run_seq",
        "pm_update_date",
    )
    return (
        records.groupBy("drug_code")
        .agg(F.max(sort_key).alias("newest"))
        .select(
            "drug_code",
            col("newest.pm_update_date").alias("pm_update_date_old"),
            "newest.detected_on",
            "newest.run_seq",
        )
    )


def compact(history: DataFrame) -> DataFrame:
    """Drop duplicates and rows whose update date is unchanged from the previous row.

    Within a (code, detection date, run) group, rows are ordered by update date, so only the
    minimum date can repeat the previous row's. The check runs on one row per group, so no task has
    to hold all rows of a code. Among duplicates, the row with the smallest URL is kept, along with
    its other columns.
    """
    group_keys = ["drug_code", "detected_on", "run_seq"]
    keys = [*group_keys, "pm_update_date"]
    values = [
        "dpd_url",
        *[name for name in history.columns if name not in [*keys, "dpd_url"]],
    ]
    deduped = history.groupBy(keys).agg(
        F.min(struct(*map(named_column, values))).alias("others")
    )

    # Wrap the date in a struct so that nulls are included in the aggregates and sort first.
    date = struct("pm_update_date")
    window = Window.partitionBy("drug_code").orderBy(
        asc_nulls_last("detected_on"), "run_seq"
    )
    unchanged = (
        history.groupBy(group_keys)
        .agg(F.min(date).alias("first"), F.max(date).alias("last"))
        .withColumn("before", lag("last").over(window))
        .filter(col("first") == col("before"))
        .select(*group_keys, "first.pm_update_date")
        .toDF(*[f"restated_{name}" for name in keys])
    )
    join_condition = [col(name).eqNullSafe(col(f"restated_{name}")) for name in keys]
    compacted = deduped.join(unchanged, join_condition, "left_anti")
    return compacted.select(*keys, "others.*").select(
        *map(named_column, history.columns)
    )


def audit_change_log(change_log: DataFrame, code_marker: str = "code=") -> DataFrame:
    """Count the raw change log rows that could cause an incorrect alert, per code and problem.

    A URL is valid if it ends with ``code_marker`` followed by the code, so legacy prefixes are
    accepted. Rows without a code are counted under the empty string.
    """
    code, n = col("drug_code"), col("n")
    date = col("pm_update_date")
    detected_on = col("detected_on")
    is_valid_url = col("dpd_url").endswith(concat(lit(code_marker), code))
    record_counts = (
        _parse_date_columns(change_log.withColumn("drug_code", _code_or_empty()))
        .groupBy(code, detected_on, date, "run_seq")
        .agg(F.count("*").alias("n"), count_if(is_valid_url).alias("n_right_url"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n))

    problems = {
        "no_code": count_where(code == ""),
        "bad_date": count_where(date.isNull()),
        "bad_detected_on": count_where(detected_on.isNull()),
        "future_date": count_where(date > detected_on),
        "wrong_url": F.sum(n - col("n_right_url")),
        "same_day_conflict": when(
            detected_on.isNotNull() & (F.min(date) != F.max(date)),
            count_where(date.isNotNull()),
        ),
        "repeated": F.sum(n - 1),
    }
    return (
        record_counts.groupBy(code, detected_on)
        .agg(*[count.alias(name) for name, count in problems.items()])
        .unpivot("drug_code", list(problems), "problem", "n_rows")
        .filter((col("n_rows") > 0) & ((code != "") | (col("problem") == "no_code")))
        .groupBy(code, "problem")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
