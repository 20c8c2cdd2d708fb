"""Column expressions for product codes and page URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, isnan, length, lit, when

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.text import strip


def normalize_code(code: Column) -> Column:
    """Cast a code to a trimmed string, preserving case, inner whitespace and leading zeros."""
    return strip(code.cast("string"))


def number_as_code(number: Column) -> Column:
    """Format a numeric value as a code: ``123.0`` becomes ``123``, and NaN becomes null."""
    integer_text = number.try_cast("decimal(38, 0)").cast("string")
    text = coalesce(when(number % 1 == 0, integer_text), number.cast("string"))
    return when(~isnan(number), text)


def page_url(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Build the page URL for a code. The code is not URL-encoded."""
    prefix, suffix = rules.url_ends
    return concat(lit(prefix), code, lit(suffix))


def is_page_url(url: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a URL matches the template. The prefix filter is pushed down to Parquet."""
    prefix, suffix = rules.url_ends
    return (
        url.startswith(prefix) & url.endswith(suffix)
        if suffix
        else url.startswith(prefix)
    )


def extract_code_from_url(url: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the untrimmed code from a URL that satisfies :func:`is_page_url`."""
    prefix, suffix = rules.url_ends
    return url.substr(lit(len(prefix) + 1), length(url) - len(prefix + suffix))
