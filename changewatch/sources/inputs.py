"""Readers for the monitor's inputs. By default, the format is inferred from the file extension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from changewatch import schemas
from changewatch.functions.codes import number_as_code
from changewatch.functions.text import named_column
from changewatch.sources import files
from changewatch.sources.formats import infer_format, get_read_options, build_reader
from changewatch.sources.hand_kept import read_csv_strictly
from changewatch.sources.tables import resolve_published_paths

REQUIRED_LOG_COLUMNS = ("drug_code", "pm_update_date", "detected_on")


def _cast_to_string(df: DataFrame, name: str) -> Column:
    """Format a code or date column as a string, regardless of its source data type."""
    value = named_column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return number_as_code(value)
    if isinstance(data_type, TimestampType | TimestampNTZType):
        value = value.cast("date")
    return value.cast("string")


def _require_columns(df: DataFrame, columns: Sequence[str], path: str) -> None:
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing}")


def _read_without_schema(
    spark: SparkSession, path: str, file_format: str | None
) -> DataFrame:
    """Read a file without an explicit schema. CSV files with malformed rows are rejected."""
    paths = resolve_published_paths(spark, path)
    file_format = file_format or infer_format(paths[0])
    if file_format == "csv":
        return read_csv_strictly(spark, paths)
    return build_reader(spark, file_format).load(paths)


def select_code(df: DataFrame, column: str = "drug_code") -> DataFrame:
    """Select ``column`` (case-sensitive) as the string column ``drug_code``."""
    if column not in df.columns:
        raise ValueError(
            f"the watchlist needs a column {column!r}, but has {df.columns}"
        )
    return df.select(_cast_to_string(df, column).alias("drug_code"))


def read_first_existing(
    spark: SparkSession, candidates: str | Sequence[str], file_format: str | None = None
) -> DataFrame:
    """Read a manually maintained table from the first candidate path that exists."""
    paths = [candidates] if isinstance(candidates, str) else list(candidates)
    for path in paths:
        if files.exists(spark, path):
            return _read_without_schema(spark, path, file_format)
    raise FileNotFoundError(f"none of these paths exists: {paths}")


def read_watchlist(
    spark: SparkSession,
    candidates: str | Sequence[str],
    code_column: str = "drug_code",
    file_format: str | None = None,
) -> DataFrame:
    """Read the raw watchlist codes from CSV, JSON Lines or Parquet."""
    return select_code(read_first_existing(spark, candidates, file_format), code_column)


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str | None = None
) -> DataFrame:
    """Read files with an explicit schema. Parquet files must contain all of its columns."""
    file_format = file_format or infer_format(path)
    if file_format == "parquet":
        # A missing column would be read as null, causing the job to write meaningless results.
        _require_columns(spark.read.parquet(path), schema.names, path)
    return build_reader(spark, file_format).schema(schema).load(path)


def read_responses(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read captured request attempts from Parquet or JSON Lines."""
    return read_table(spark, path, schemas.RESPONSES, file_format)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as typed rows, from its published location or directly from CSV files.

    The read fails on a mismatched header or a malformed value.
    """
    return (
        build_reader(spark, "csv")
        .schema(schemas.SNAPSHOT)
        .load(resolve_published_paths(spark, path))
    )


def read_change_log(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a change log by column name, casting codes and dates to strings.

    Extra columns are preserved. A missing run number defaults to 0.
    """
    log_df = _read_without_schema(spark, path, file_format)
    _require_columns(log_df, REQUIRED_LOG_COLUMNS, path)
    missing = {
        name: lit(None) for name in schemas.HISTORY.names if name not in log_df.columns
    }
    return log_df.withColumns(missing).select(
        *[_cast_to_string(log_df, name).alias(name) for name in REQUIRED_LOG_COLUMNS],
        col("dpd_url").cast("string"),
        coalesce(col("run_seq").try_cast("bigint"), lit(0)).alias("run_seq"),
        *[
            named_column(name)
            for name in log_df.columns
            if name not in schemas.HISTORY.names
        ],
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Stream files from a directory recursively, without partition discovery."""
    reader = spark.readStream.format(file_format).options(
        **get_read_options(file_format)
    )
    return reader.schema(schema).option("recursiveFileLookup", True).load(path)


def _table_property(name: str, schema: StructType) -> property:
    return property(
        lambda self: self.spark.read.schema(schema).parquet(self.path(name))
    )


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each input table as ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    watchlist = _table_property("watchlist", schemas.WATCHLIST)
    responses = _table_property("responses", schemas.RESPONSES)
    observations = _table_property("observations", schemas.OBSERVATIONS)
    change_log = _table_property("change_log", schemas.CHANGE_LOG)
    snapshot_lines = _table_property("snapshot_lines", schemas.SNAPSHOT_LINES)
    page_reviews = _table_property("page_reviews", schemas.PAGE_REVIEWS)
    review_corrections = _table_property(
        "review_corrections", schemas.REVIEW_CORRECTIONS
    )
    run_calendar = _table_property("run_calendar", schemas.RUN_CALENDAR)
    extraction_rules = _table_property("extraction_rules", schemas.EXTRACTION_RULES)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return files.exists(self.spark, self.path(name))

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read the table as a stream. The path is a glob so that it can match a single file."""
        return stream_files(self.spark, f"{self.folder}/{{{name}}}.parquet", schema)

    @property
    def watchlist_paths(self) -> list[str]:
        """Candidate paths for the watchlist, which is edited manually and may be CSV or JSON."""
        return [
            f"{self.folder}/watchlist.{suffix}" for suffix in ("parquet", "csv", "json")
        ]
