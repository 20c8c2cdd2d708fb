"""Response filters and projections shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower


def with_lowercase_body(responses: DataFrame) -> DataFrame:
    """Add ``lowered``, the lowercase body, for case-insensitive searches."""
    return responses.withColumn("lowered", lower("body"))


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses and add the ``lowered`` column."""
    return with_lowercase_body(responses.filter(col("http_status") == 200))


def deduplicate_responses(
    responses: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select ``response_id`` and the given columns, then deduplicate to one row per response.

    Rows that share an id are assumed to be exact duplicates.
    """
    aliased = [expr.alias(name) for name, expr in derived.items()]
    return responses.select("response_id", *columns, *aliased).distinct()
