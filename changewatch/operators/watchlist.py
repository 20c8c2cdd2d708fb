"""Clean drug codes and build the list of pages to check from the watchlist."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.codes import (
    extract_code_from_url,
    is_page_url,
    normalize_code,
    page_url,
)


def clean_codes(df: DataFrame) -> DataFrame:
    """Trim ``drug_code`` and drop rows where it is null or blank."""
    code = col("drug_code")
    return df.withColumn("drug_code", normalize_code(code)).filter(code != "")


def get_watched_codes(watchlist: DataFrame) -> DataFrame:
    """Return the distinct codes on the watchlist."""
    return clean_codes(watchlist.select("drug_code")).distinct()


def build_request_list(watchlist: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each watched code with its request URL and its watchlist row count."""
    code_counts = (
        clean_codes(watchlist).groupBy("drug_code").agg(count("*").alias("n_rows"))
    )
    url = page_url(col("drug_code"), rules)
    return code_counts.select("drug_code", url.alias("dpd_url"), "n_rows")


def with_page_code(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to product page requests and add ``drug_code``, extracted verbatim from the URL."""
    url = col("dpd_url")
    return responses.filter(is_page_url(url, rules)).withColumn(
        "drug_code", extract_code_from_url(url, rules)
    )


def compute_code_coverage(**sources: DataFrame) -> DataFrame:
    """Return one row per code, with a presence flag for each source named after its keyword."""
    tagged_sources = [
        df.select("drug_code", lit(index).alias("source"))
        for index, df in enumerate(sources.values())
    ]
    flags = [
        bool_or(col("source") == index).alias(name)
        for index, name in enumerate(sources)
    ]
    return (
        clean_codes(reduce(DataFrame.union, tagged_sources))
        .groupBy("drug_code")
        .agg(*flags)
    )
