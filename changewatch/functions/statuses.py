"""Classify request attempts and completed checks.

Attempt-level functions reference the ``schemas.RESPONSES`` columns by name and read the lowercased
page from the ``lowered`` column. Predicates in this module never return null.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, when

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions.pages import (
    extract_any_date_text,
    has_notice,
    extract_labelled_date_text,
)

# Check statuses. The two prefixes are followed by the HTTP status code or the error kind.
OK = "OK"
OK_FALLBACK = "OK_FALLBACK"
NO_E_PM = "NO_E_PM"
NOT_FOUND = "NOT_FOUND"
FAILED = "FAILED"
HTTP_PREFIX = "HTTP_"
REQUEST_ERROR_PREFIX = "REQUEST_ERR: "


def is_page() -> Column:
    """Check whether the attempt returned a page: HTTP 200 and no network error."""
    status = col("http_status")
    return status.isNotNull() & (status == 200) & col("error_kind").isNull()


def is_timeout(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the attempt failed with a retryable network error."""
    return coalesce(col("error_kind").isin(*rules.retryable_errors), lit(False))


def is_retryable(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the attempt has a retryable HTTP status or network error."""
    has_retryable_status = coalesce(
        col("http_status").isin(*rules.retryable_statuses), lit(False)
    )
    return has_retryable_status | is_timeout(rules)


def is_planned_attempt(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the attempt number is within the range allowed by the retry policy."""
    return isnotnull("attempt") & col("attempt").between(1, rules.fallback_attempt)


def classify_response(rules: Rules = DEFAULT_RULES) -> Column:
    """Classify the response as ``retryable``, ``page`` or ``other``."""
    return (
        when(is_retryable(rules), "retryable")
        .when(is_page(), "page")
        .otherwise("other")
    )


def retry_delay_seconds(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the client's backoff delay after the attempt, in seconds."""
    base_delay = when(is_timeout(rules), rules.error_pause_seconds).otherwise(
        rules.status_pause_seconds
    )
    should_retry = is_retryable(rules) & col("attempt").between(1, rules.max_retries)
    return when(should_retry, col("attempt") * base_delay).otherwise(0)


def attempt_date_text(rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the attempt's date string using the rules. The fallback attempt accepts any date."""
    body_lower = col("lowered")
    is_fallback = col("attempt") == rules.fallback_attempt
    date_text = when(is_fallback, extract_any_date_text(body_lower)).otherwise(
        extract_labelled_date_text(body_lower, rules)
    )
    return when(is_page(), date_text)


def attempt_status(date_text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Derive a check's status from its final attempt and its :func:`attempt_date_text`."""
    error_kind = col("error_kind")
    http_status = col("http_status")
    is_fallback = col("attempt") == rules.fallback_attempt
    return (
        when(date_text.isNotNull(), when(is_fallback, OK_FALLBACK).otherwise(OK))
        .when(is_fallback | is_retryable(rules), FAILED)
        .when(
            is_page(),
            when(has_notice(col("lowered"), rules), NO_E_PM).otherwise(NOT_FOUND),
        )
        .when(error_kind.isNotNull(), concat(lit(REQUEST_ERROR_PREFIX), error_kind))
        .when(
            http_status.isNotNull(),
            concat(lit(HTTP_PREFIX), http_status.cast("string")),
        )
        .otherwise(FAILED)
    )


def is_error(status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a status is a network error. Responses such as ``HTTP_404`` do not count."""
    has_error_marker = reduce(
        or_, [status.contains(marker) for marker in rules.error_markers], lit(False)
    )
    return status.isNotNull() & has_error_marker


def is_failure(status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a status means no page was fetched, due to a network or HTTP error."""
    return is_error(status, rules) | (
        status.isNotNull() & status.startswith(HTTP_PREFIX)
    )
