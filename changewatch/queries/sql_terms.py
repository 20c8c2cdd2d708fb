"""SQL fragments shared by the DuckDB queries."""

URL_PREFIX = "https://registry.example/info?lang=en&code="
SPACE = r"[\t-\r\x85\p{Z}]"
ANY_I = "[iıİ]"
ISO_DATE = "([0-9]{4}-[0-9]{2}-[0-9]{2})"

IS_PAGE = "coalesce(http_status = 200 AND error_kind IS NULL, false)"
IS_TIMEOUT = "coalesce(error_kind IN ('ConnectTimeout', 'ReadTimeout'), false)"
IS_RETRYABLE = (
    f"(coalesce(http_status IN (403, 429, 500, 502, 503), false) OR {IS_TIMEOUT})"
)
IS_ERROR = "(contains(fetch_status, 'ERR') OR contains(fetch_status, 'FAILED'))"
HAS_CHANGED = "CAST(pm_update_date IS NOT NULL AND pm_update_date IS DISTINCT FROM pm_update_date_old AS INT)"

_NOTICE = "Electronic product monograph is not available"
_NOTICE = _NOTICE.replace("i", ANY_I).replace(" ", f"{SPACE}+")
HAS_NOTICE = f"coalesce(regexp_matches(body, '(?i){_NOTICE}'), false)"
ANY_DATE_TEXT = f"nullif(regexp_extract(body, '{ISO_DATE}', 1), '')"
RULE_DATE_TEXTS = [
    f"nullif(regexp_extract(body, '(?is){anchors}.*?Date[^0-9]*{ISO_DATE}', 1), '')"
    for anchors in (
        f"Product{SPACE}+Monograph",
        f"Veter{ANY_I}nary.*?Monograph",
        "Monograph",
    )
]
LABELLED_DATE_TEXT = f"coalesce({', '.join(RULE_DATE_TEXTS)})"
DOCUMENT_LINKS = r"""regexp_extract_all(body, 'href="([^"]*\.[pP][dD][fF])"', 1)"""


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace and converts empty strings to null."""
    return f"nullif(regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def day(expr: str) -> str:
    """Build SQL that strictly parses a YYYY-MM-DD date, yielding null if it is invalid."""
    is_iso = f"regexp_full_match({expr}, '{ISO_DATE}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({expr} AS DATE) END"


CODE = trim_sql("drug_code")
CODE_IN_URL = trim_sql(
    f"CASE WHEN starts_with(dpd_url, '{URL_PREFIX}')"
    f" THEN substr(dpd_url, {len(URL_PREFIX) + 1}) END"
)
