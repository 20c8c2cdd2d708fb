"""Reader and writer options that let arbitrary strings round-trip through files."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
}

# Multiline CSV files are not splittable (one task reads each), so limit the rows per file.
CSV_ROWS_PER_FILE = 1_000_000

# RFC 4180: a header, and quotes doubled instead of escaped with a backslash.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_READ_OPTIONS = {
    # Disable enforceSchema so that a header that differs from the schema raises an error;
    # otherwise columns would be bound by position.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    },
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "parquet": {},
}


def infer_format(path: str) -> str:
    """Infer the file format from a path's suffix, defaulting to Parquet (e.g. for directories)."""
    suffix = PurePosixPath(path).suffix.lower()
    if suffix in (".xls", ".xlsx", ".ods"):
        raise ValueError(f"{path} is a spreadsheet; save it as CSV")
    return FORMAT_BY_SUFFIX.get(suffix, "parquet")


def get_read_options(file_format: str) -> dict:
    """Return the batch and streaming read options for CSV, JSON Lines or Parquet."""
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {sorted(_READ_OPTIONS)}"
        )
    return _READ_OPTIONS[file_format]


def build_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Build a reader that fails on malformed records and mismatched headers."""
    return spark.read.format(file_format).options(**get_read_options(file_format))


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a writer that round-trips with :func:`build_reader`, except for CSV empty strings."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
