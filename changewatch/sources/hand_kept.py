"""Strict, parallel reader for manually edited CSV files that never drops rows silently.

Spark's built-in reader tolerates malformed input: it reads the rest of the file as one value after
an unclosed quote, and it drops extra fields. In multiline mode it also reads each file in a single
task. This reader can split files at any line. The parity of the preceding quote count determines
whether a line starts inside a quoted value, and only those lines are merged into multiline records.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from changewatch.functions.text import csv_fields, csv_value
from changewatch.operators.scaling import with_pushdown_barrier
from changewatch.sources.scratch import materialize

_MAX_PREVIEW_CHARS = 120


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as lines. ``split_start`` and ``place`` give the order within each file."""
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )


def read_csv_strictly(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files as string columns, using each file's own header.

    Blank lines are skipped and short rows are padded with nulls. Malformed quoting, or a row with
    more fields than the header, raises ``ValueError`` with the file name and the offending text.
    """
    lines = materialize(
        _parse_csv_lines(_with_quote_parity(read_lines(spark, paths))), "csv-lines"
    )
    single_line_records = lines.filter(isnull("record_no") & isnotnull("fields"))
    file_stats = _collect_file_stats(lines)
    for file in file_stats:
        if file.broken is not None:
            raise ValueError(
                f"{file.file_name} has broken quoting in the line {file.broken!r}"
            )
    records = single_line_records
    if any(file.spans_lines for file in file_stats):
        records = single_line_records.unionByName(
            _merge_multiline_records(lines), allowMissingColumns=True
        )
        file_stats = _collect_file_stats(records)

    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for file in (file for file in file_stats if file.header):
        if file.width > len(file.header):
            raise ValueError(
                f"{file.file_name} has more fields than its header in {file.widest!r}"
            )
        files_by_header.setdefault(_normalize_column_names(file.header), []).append(
            file.file_name
        )
    if not files_by_header:
        raise ValueError(f"{', '.join(paths)} has no header")
    df = _drop_headers(records, file_stats)
    dfs = [
        (
            df.filter(col("file_name").isin(file_names))
            if len(files_by_header) > 1
            else df
        ).select(
            *[
                csv_value(get("fields", index)).alias(name)
                for index, name in enumerate(header)
            ]
        )
        for header, file_names in files_by_header.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _with_quote_parity(lines: DataFrame) -> DataFrame:
    """Add ``flips`` (a line's quote count mod 2) and its per-file running sum, ``flips_so_far``."""
    text = col("line_text")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    lines = lines.withColumn("flips", n_quotes % 2)
    if lines.filter(col("flips") == 1).isEmpty():
        return lines.withColumn("flips_so_far", lit(0))
    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    prior_split_totals = (
        lines.groupBy(split_keys)
        .agg(F.sum("flips").alias("own"))
        .select(
            *split_keys, (F.sum("own").over(file_window) - col("own")).alias("earlier")
        )
    )
    split_running_sum = F.sum("flips").over(
        Window.partitionBy(split_keys).orderBy("place")
    )
    return lines.join(prior_split_totals, split_keys).withColumn(
        "flips_so_far", col("earlier") + split_running_sum
    )


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse single-line records into ``fields`` and tag multiline fragments with ``record_no``."""
    raw = col("line_text")
    running_sum = col("flips_so_far")
    starts_in_quotes = (running_sum - col("flips")) % 2 == 1
    ends_in_quotes = running_sum % 2 == 1
    text = when(
        raw.endswith("\r") & ~ends_in_quotes, left(raw, length(raw) - 1)
    ).otherwise(raw)
    # Balance the quotes so that each line of a multiline record can be parsed on its own.
    balanced = concat_ws(
        "", when(starts_in_quotes, '"'), "text", when(ends_in_quotes, '"')
    )
    parsed = with_pushdown_barrier(
        lines.withColumn("text", text), fields=csv_fields(balanced)
    )
    has_unquoted_cr = col("text").contains("\r") & exists(
        "fields", lambda field: field.contains("\r") & ~field.startswith('"')
    )
    is_malformed = (array_join("fields", ",") != balanced) | has_unquoted_cr
    is_fragment = starts_in_quotes | ends_in_quotes
    return parsed.select(
        "file_name",
        struct("split_start", "place").alias("position"),
        when(~is_fragment & (col("text") != ""), col("fields")).alias("fields"),
        when(is_fragment, ceil(running_sum / 2)).alias("record_no"),
        when(is_fragment | is_malformed, col("text")).alias("text"),
        is_malformed.alias("is_broken"),
        (ends_in_quotes & ~starts_in_quotes).alias("opens"),
        "flips",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    sorted_text = sort_array(collect_list(struct("position", "text")))["text"]
    return (
        lines.filter(isnotnull("record_no"))
        .groupBy("file_name", "record_no")
        .agg(
            F.min("position").alias("position"),
            array_join(sorted_text, "\n").alias("text"),
        )
        .withColumn("fields", csv_fields(col("text")))
    )


def _collect_file_stats(records: DataFrame) -> list[Row]:
    """For each file, its header, its widest record, and any line with broken quoting."""

    def position_if(condition: Column) -> Column:
        return when(condition, col("position"))

    preview = left("text", lit(_MAX_PREVIEW_CHARS))
    n_fields = array_size("fields")
    unclosed = when(F.sum("flips") % 2 == 1, max_by(preview, position_if(col("opens"))))
    record_position = position_if(isnotnull("fields"))
    widest_record = array_join(max_by("fields", n_fields), ",")
    stats_df = records.groupBy("file_name").agg(
        coalesce(min_by(preview, position_if(col("is_broken"))), unclosed).alias(
            "broken"
        ),
        bool_or("opens").alias("spans_lines"),
        transform(min_by("fields", record_position), csv_value).alias("header"),
        F.min(record_position)["place"].alias("header_place"),
        F.max(n_fields).alias("width"),
        left(widest_record, lit(_MAX_PREVIEW_CHARS)).alias("widest"),
    )
    return sorted(stats_df.collect(), key=lambda file: file.file_name)


def _drop_headers(records: DataFrame, file_stats: list[Row]) -> DataFrame:
    header_line_ids = [file.header_place for file in file_stats if file.header]
    return records.filter(~col("position.place").isin(header_line_ids))


def _normalize_column_names(header: list[str | None]) -> tuple[str, ...]:
    """Replace blank or duplicate column names with positional ``_cN`` names."""
    names: list[str] = []
    for index, name in enumerate(header):
        is_valid = name and name.lower() not in map(str.lower, names)
        names.append(name if is_valid else f"_c{index}")
    return tuple(names)
