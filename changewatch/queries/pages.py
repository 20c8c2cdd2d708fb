"""Queries over the content of captured pages."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import extraction, page_quality
from changewatch.operators.outcomes import resolve_attempts
from changewatch.queries.sql_terms import (
    ANY_DATE_TEXT,
    ANY_I,
    DOCUMENT_LINKS,
    HAS_NOTICE,
    IS_PAGE,
    IS_RETRYABLE,
    ISO_DATE,
    LABELLED_DATE_TEXT,
    RULE_DATE_TEXTS,
    SPACE,
    day,
    trim_sql,
)
from changewatch.sources.inputs import Dataset


def page_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monograph date, 'not available' notice flag and first date from each page."""
    return extraction.page_dates(Dataset(spark, data_dir).responses)


PAGE_DATES_SQL = f"""
SELECT response_id, rule_no, date_text, {day("date_text")} AS pm_update_date, has_notice,
       first_date_text
FROM (SELECT DISTINCT response_id,
             CASE WHEN {RULE_DATE_TEXTS[0]} IS NOT NULL THEN 1
                  WHEN {RULE_DATE_TEXTS[1]} IS NOT NULL THEN 2
                  WHEN {RULE_DATE_TEXTS[2]} IS NOT NULL THEN 3 END AS rule_no,
             {LABELLED_DATE_TEXT} AS date_text, {HAS_NOTICE} AS has_notice,
             {ANY_DATE_TEXT} AS first_date_text
      FROM responses WHERE http_status = 200)
"""


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retry and fallback rules to get one status and date per page and run."""
    return resolve_attempts(Dataset(spark, data_dir).responses)


FETCH_OUTCOMES_SQL = f"""
WITH deciding AS (
    SELECT *, if(attempt = 6, {ANY_DATE_TEXT}, {LABELLED_DATE_TEXT}) AS date_text
    FROM responses
    WHERE attempt BETWEEN 1 AND 6 AND NOT {IS_RETRYABLE}
    QUALIFY row_number() OVER (PARTITION BY run_seq, dpd_url ORDER BY attempt, response_id) = 1
)
SELECT run_seq, dpd_url, response_id, attempt,
       CASE WHEN attempt IS NULL THEN 'FAILED'
            WHEN attempt = 6 THEN if({IS_PAGE} AND date_text IS NOT NULL, 'OK_FALLBACK', 'FAILED')
            WHEN error_kind IS NOT NULL THEN 'REQUEST_ERR: ' || error_kind
            WHEN http_status IS NULL THEN 'FAILED'
            WHEN http_status <> 200 THEN 'HTTP_' || http_status
            WHEN date_text IS NOT NULL THEN 'OK'
            WHEN {HAS_NOTICE} THEN 'NO_E_PM'
            ELSE 'NOT_FOUND' END AS fetch_status,
       if(fetch_status IN ('OK', 'OK_FALLBACK'), {day("date_text")}, NULL) AS pm_update_date
FROM (SELECT DISTINCT run_seq, dpd_url FROM responses) LEFT JOIN deciding USING (run_seq, dpd_url)
"""

# Outcomes joined to the body and fetch time of the response that determined them.
DECIDING_PAGES_SQL = f"""
SELECT * FROM ({FETCH_OUTCOMES_SQL})
JOIN (SELECT DISTINCT response_id, body, fetched_at FROM responses) USING (response_id)
"""


def rule_set_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a date from each page with each configured rule set."""
    dataset = Dataset(spark, data_dir)
    return extraction.apply_rule_sets(dataset.responses, dataset.extraction_rules)


def _phrase_regex_sql(column: str) -> str:
    escaped = f"regexp_replace(regexp_escape({column}), '(?i){ANY_I}', '{ANY_I}', 'g')"
    return rf"replace(regexp_replace({escaped}, '(\\ )+', ' ', 'g'), ' ', '{SPACE}+')"


RULE_SET_EXTRACTION_SQL = f"""
WITH patterns AS (
    SELECT *, '(?is)' || {_phrase_regex_sql("first_anchor")} || '.*?'
              || coalesce({_phrase_regex_sql("second_anchor")} || '.*?', '')
              || {_phrase_regex_sql("date_label")} || '[^0-9]*{ISO_DATE}' AS pattern
    FROM extraction_rules
), taken AS (
    SELECT response_id, rule_set, rule_id, priority, regexp_extract(body, pattern, 1) AS date_text
    FROM responses JOIN patterns ON regexp_matches(body, pattern)
    WHERE http_status = 200
)
SELECT response_id, rule_set, rule_id, date_text, {day("date_text")} AS pm_update_date
FROM taken
QUALIFY row_number() OVER (PARTITION BY response_id, rule_set ORDER BY priority, rule_id) = 1
"""


def latest_page_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monograph section's first and latest date; these differ if it lists editions."""
    return extraction.latest_page_dates(Dataset(spark, data_dir).responses)


LATEST_PAGE_DATE_SQL = f"""
WITH sections AS (
    SELECT DISTINCT response_id, regexp_extract(body, '(?is)(Monograph.*?)(<footer|$)', 1) AS part
    FROM responses WHERE http_status = 200
), labelled AS (
    SELECT response_id, unnest(texts) AS date_text, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, regexp_extract_all(part, '(?i)Date[^0-9]*{ISO_DATE}', 1) AS texts FROM sections)
)
SELECT response_id, arg_min(found, place) AS first_date, max(found) AS latest_date,
       CAST(count(DISTINCT found) AS INT) AS n_dates
FROM (SELECT *, {day("date_text")} AS found FROM labelled)
WHERE found IS NOT NULL
GROUP BY response_id
"""


def product_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand, licence holder, substance and market status from each product's latest page."""
    return extraction.product_register(Dataset(spark, data_dir).responses)


def _extract_field_sql(name: str) -> str:
    expr = f"""regexp_extract(body, 'data-field="{name}">([^<]*)<', 1)"""
    for entity, character in (
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&amp;", "&"),
    ):
        expr = f"replace({expr}, '{entity}', '{character}')"
    return f"{trim_sql(expr)} AS {name}"


PRODUCT_REGISTER_SQL = f"""
SELECT dpd_url, run_seq, {_extract_field_sql("brand")}, {_extract_field_sql("holder")}, {_extract_field_sql("substance")},
       {_extract_field_sql("market_status")}
FROM responses
WHERE {IS_PAGE} AND brand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dpd_url ORDER BY run_seq DESC, response_id DESC) = 1
"""


def suspect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates that come from the fallback, conflict with a notice, or are invalid or future."""
    return page_quality.suspect_dates(Dataset(spark, data_dir).responses)


SUSPECT_DATES_SQL = f"""
SELECT run_seq, dpd_url, pm_update_date, fetch_status = 'OK_FALLBACK' AS from_fallback,
       {HAS_NOTICE} AS despite_notice, pm_update_date IS NULL AS is_impossible,
       coalesce(pm_update_date > CAST(fetched_at AS DATE), false) AS in_future
FROM ({DECIDING_PAGES_SQL})
WHERE fetch_status IN ('OK', 'OK_FALLBACK')
  AND (from_fallback OR despite_notice OR is_impossible OR in_future)
"""


def silent_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that date comparison misses: the link changed but the date did not."""
    return page_quality.silent_document_changes(Dataset(spark, data_dir).responses)


SILENT_DOCUMENT_CHANGES_SQL = f"""
WITH linked AS (
    SELECT *, {DOCUMENT_LINKS}[1] AS link FROM ({DECIDING_PAGES_SQL})
    WHERE fetch_status = 'OK' AND pm_update_date IS NOT NULL AND link IS NOT NULL
)
SELECT b.dpd_url, b.run_seq, a.run_seq AS previous_run_seq, b.pm_update_date,
       a.link AS link_before, b.link AS link_after
FROM linked b ASOF JOIN linked a ON a.dpd_url = b.dpd_url AND a.run_seq < b.run_seq
WHERE a.pm_update_date = b.pm_update_date AND a.link <> b.link
"""


def extraction_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per run that lost, gained or changed a date; a site redesign shows as losses."""
    return page_quality.extraction_regressions(Dataset(spark, data_dir).responses)


EXTRACTION_REGRESSIONS_SQL = f"""
WITH taken AS (
    SELECT run_seq, dpd_url, pm_update_date AS d FROM ({FETCH_OUTCOMES_SQL})
    WHERE fetch_status IN ('OK', 'NO_E_PM', 'NOT_FOUND')
)
SELECT b.run_seq, count(*) AS n_compared,
       count(*) FILTER (a.d IS NOT NULL AND b.d IS NULL) AS n_lost,
       count(*) FILTER (a.d IS NULL AND b.d IS NOT NULL) AS n_gained,
       count(*) FILTER (a.d <> b.d) AS n_changed,
       n_lost / nullif(count(a.d), 0) AS lost_share
FROM taken b ASOF JOIN taken a ON a.dpd_url = b.dpd_url AND a.run_seq < b.run_seq
GROUP BY b.run_seq
"""


def monograph_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked by shared monograph files, so their alerts can be reviewed together."""
    return extraction.monograph_families(Dataset(spark, data_dir).responses)


MONOGRAPH_FAMILIES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT dpd_url, unnest({DOCUMENT_LINKS}) AS link FROM responses WHERE {IS_PAGE}
), reached AS (
    SELECT dpd_url, dpd_url AS relative_url FROM links
    UNION
    SELECT reached.dpd_url, b.dpd_url
    FROM reached JOIN links a ON a.dpd_url = relative_url JOIN links b ON b.link = a.link
)
SELECT dpd_url, min(relative_url) AS family_url, count(*) AS family_size
FROM reached GROUP BY dpd_url
"""
