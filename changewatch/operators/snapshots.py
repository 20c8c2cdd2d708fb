"""Sort, parse and compare published snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    input_file_name,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    right,
    row_number,
    size,
    struct,
    when,
)

from changewatch import schemas
from changewatch.functions.codes import normalize_code
from changewatch.functions.dates import parse_date
from changewatch.functions.text import csv_fields, csv_value
from changewatch.operators.changes import changed_rows
from changewatch.operators.scaling import with_pushdown_barrier, with_row_numbers

_FIELDS = schemas.SNAPSHOT.names
_DATE_FIELDS = ("pm_update_date", "checked_on", "pm_update_date_old")
_IDS_PER_RUN = 2**40


def order_snapshot(snapshot: DataFrame) -> DataFrame:
    """Select the seven published columns of a run's snapshot, sorted lexicographically by code."""
    return snapshot.select(*_FIELDS).orderBy(
        "drug_code", asc_nulls_last("pm_update_date")
    )


def with_file_order_row_numbers(published: DataFrame) -> DataFrame:
    """Add ``row_no``, numbering rows by source file name and then by position within the file.

    Each CSV file is read in full and in order by one task, and holds a bounded number of rows. The
    running total is computed over one row per file.
    """
    indexed = published.withColumns(
        {"file": input_file_name(), "place": monotonically_increasing_id()}
    )
    offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets = indexed.groupBy("file").count().select("file", offset.alias("offset"))
    file_row_no = row_number().over(Window.partitionBy("file").orderBy("place"))
    return (
        indexed.withColumn("in_file", file_row_no)
        .join(offsets, "file")
        .select((col("offset") + col("in_file")).alias("row_no"), *published.columns)
    )


def assign_line_ids(raw_lines: DataFrame, run_seq: int) -> DataFrame:
    """Convert the ``read_lines`` output for one run's CSV files into a table of snapshot lines.

    Ids follow file and line order, and are unique across runs.
    """
    run_lines = raw_lines.withColumn("run_seq", lit(run_seq))
    numbered = with_row_numbers(
        run_lines, ["run_seq"], ["file_name", "split_start", "place"]
    )
    file_starts = numbered.groupBy("file_name").agg(
        F.min("row_no").alias("first_row_no")
    )
    id_cols = {
        "line_id": col("row_no") + run_seq * _IDS_PER_RUN,
        "line_no": col("row_no") - col("first_row_no") + 1,
    }
    return (
        numbered.join(file_starts, "file_name")
        .withColumns(id_cols)
        .to(schemas.SNAPSHOT_LINES)
    )


def _rejection_reason() -> Column:
    """Return the first validation error for a line in :func:`parse_lines`, or null if valid."""
    reason = (
        when(col("line") == "", "blank_line")
        .when(array_join("fields", ",") != col("line"), "broken_quoting")
        .when(size("fields") != len(_FIELDS), "wrong_field_count")
        .when(isnull("drug_code") | (col("drug_code") == ""), "no_code")
        .when(isnull("has_changed"), "bad_has_changed")
        .when(isnull("checked_on"), "bad_checked_on")
    )
    for name in ("pm_update_date", "pm_update_date_old"):
        reason = reason.when(isnull(name) & isnotnull(f"text.{name}"), f"bad_{name}")
    return reason


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed snapshot fields, setting ``reason`` on invalid lines."""
    raw = col("line_text")
    line = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    tokenized = with_pushdown_barrier(
        lines.filter(col("line_no") != 1).withColumn("line", line),
        fields=csv_fields(col("line")),
    )
    text = struct(
        *[csv_value(get("fields", i)).alias(name) for i, name in enumerate(_FIELDS)]
    )
    change_flag = col("text.has_changed")
    parsed = with_pushdown_barrier(
        tokenized.withColumn("text", text),
        drug_code=normalize_code(col("text.drug_code")),
        dpd_url=col("text.dpd_url"),
        fetch_status=col("text.fetch_status"),
        has_changed=when(change_flag == "1", 1).when(change_flag == "0", 0),
        **{name: parse_date(col(f"text.{name}")) for name in _DATE_FIELDS},
    )
    return parsed.select(*lines.columns, *_FIELDS, _rejection_reason().alias("reason"))


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows. ``has_changed`` is kept as published."""
    return (
        parse_lines(lines)
        .filter(isnull("reason"))
        .select(*schemas.SNAPSHOT_ARCHIVE.names)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid non-header lines unchanged, each with its rejection reason."""
    return (
        parse_lines(lines)
        .filter(isnotnull("reason"))
        .select(*schemas.REJECTED_LINES.names)
    )


def get_flagged_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with ``has_changed`` set.

    The flag is the last field, so prefiltering on the line suffix avoids parsing most lines.
    """
    return changed_rows(
        get_valid_lines(lines.filter(right("line_text", lit(3)).contains("1")))
    )


def _run_pairs_by_run(valid_lines: DataFrame) -> Column:
    """Build a map from each run to the one or two pairs of consecutive runs that include it."""
    pair = struct("run_seq", "previous_run_seq")
    return (
        valid_lines.select("run_seq")
        .distinct()
        .withColumn("previous_run_seq", lag("run_seq").over(Window.orderBy("run_seq")))
        .filter(isnotnull("previous_run_seq"))
        .withColumn("member", explode(array("run_seq", "previous_run_seq")))
        .groupBy("member")
        .agg(collect_list(pair).alias("pairs"))
        .select(map_from_entries(collect_list(struct("member", "pairs"))))
        .scalar()
    )


def diff_snapshots(valid_lines: DataFrame) -> DataFrame:
    """Diff each published run against the previous one, including unflagged differences.

    Each line is replicated to the run pairs that include its run, so all comparisons share a
    single shuffle.
    """
    paired = valid_lines.withColumnRenamed("run_seq", "own_run")
    paired = paired.withColumn("pairs", _run_pairs_by_run(valid_lines)[col("own_run")])
    is_after = col("own_run") == col("run_seq")
    before = col("date_before")
    after = col("date_after")
    difference = (
        when(col("only_after"), "added")
        .when(col("only_before"), "removed")
        .when(before.isNull() & after.isNotNull(), "date_found")
        .when(before.isNotNull() & after.isNull(), "date_lost")
        .when(before != after, "date_changed")
    )
    keys = ["run_seq", "previous_run_seq", "drug_code"]
    return (
        paired.select("*", inline("pairs"))
        .groupBy(keys)
        .agg(
            bool_and(is_after).alias("only_after"),
            bool_and(~is_after).alias("only_before"),
            min_by("pm_update_date", when(~is_after, col("line_id"))).alias(
                "date_before"
            ),
            min_by("pm_update_date", when(is_after, col("line_id"))).alias(
                "date_after"
            ),
        )
        .select(*keys, difference.alias("difference"), before, after)
        .filter(isnotnull("difference"))
    )


def reconcile_with_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return changes from published runs that are only in the snapshot or only in the history."""
    keys = ["run_seq", "drug_code", "pm_update_date"]
    published = get_flagged_lines(lines).select(*keys, lit(True).alias("published"))
    published_runs = lines.select(collect_set("run_seq")).scalar()
    logged = history.filter(array_contains(published_runs, col("run_seq")))
    return (
        published.union(logged.select(*keys, lit(False)))
        .filter(isnotnull("pm_update_date"))
        .groupBy(keys)
        .agg(bool_or("published").alias("any"), bool_and("published").alias("all"))
        .filter(col("any") == col("all"))
        .select(
            *keys, when(col("all"), "snapshot").otherwise("history").alias("found_in")
        )
    )
