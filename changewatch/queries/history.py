"""Queries on the change log."""

from pyspark.sql import DataFrame, SparkSession

from changewatch import schemas
from changewatch.operators import history, revision_reports, timeline
from changewatch.operators.code_reports import stale_by_team
from changewatch.operators.extraction import product_register
from changewatch.plans.history import compact_history, seed_history
from changewatch.queries.pages import PRODUCT_REGISTER_SQL
from changewatch.queries.sql_terms import CODE, URL_PREFIX, day
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the change log into typed rows, trimming codes and setting malformed dates to null."""
    return history.parse_history(Dataset(spark, data_dir).change_log)


HISTORY_SCAN_SQL = f"""
SELECT {CODE} AS drug_code, {day("pm_update_date")} AS pm_update_date,
       {day("detected_on")} AS detected_on, dpd_url, run_seq, remark
FROM change_log WHERE {CODE} IS NOT NULL
"""


def last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's last known monograph date, the baseline for the next run."""
    return history.last_known(history_scan(spark, data_dir))


LAST_KNOWN_SQL = f"""
SELECT drug_code, pm_update_date AS pm_update_date_old, detected_on, run_seq
FROM ({HISTORY_SCAN_SQL})
QUALIFY row_number() OVER (
    PARTITION BY drug_code
    ORDER BY detected_on DESC NULLS FIRST, run_seq DESC, pm_update_date DESC NULLS LAST) = 1
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the change log, compact it by dropping rows with an unchanged date and read it back."""
    store = Store.scratch(spark)
    seed_history(store, Dataset(spark, data_dir).change_log)
    return compact_history(store).select(*schemas.HISTORY.names)


HISTORY_COMPACTION_SQL = f"""
SELECT * EXCLUDE (remark) FROM ({HISTORY_SCAN_SQL})
WINDOW w AS (PARTITION BY drug_code ORDER BY detected_on NULLS LAST, run_seq,
             pm_update_date NULLS FIRST, dpd_url NULLS FIRST)
QUALIFY row_number() OVER w = 1 OR pm_update_date IS DISTINCT FROM lag(pm_update_date) OVER w
"""


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per code, data quality issues from manual edits that cause false or missed alerts."""
    return history.audit_change_log(Dataset(spark, data_dir).change_log)


HISTORY_AUDIT_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL}), problems (drug_code, problem) AS (
    SELECT '', 'no_code' FROM change_log WHERE {CODE} IS NULL
    UNION ALL SELECT drug_code, 'bad_date' FROM h WHERE pm_update_date IS NULL
    UNION ALL SELECT drug_code, 'bad_detected_on' FROM h WHERE detected_on IS NULL
    UNION ALL SELECT drug_code, 'future_date' FROM h WHERE pm_update_date > detected_on
    UNION ALL SELECT drug_code, 'wrong_url' FROM h
        WHERE dpd_url IS NULL OR NOT ends_with(dpd_url, 'code=' || drug_code)
    UNION ALL SELECT drug_code, 'same_day_conflict' FROM h
        WHERE EXISTS (SELECT 1 FROM h o WHERE o.drug_code = h.drug_code
                      AND o.detected_on = h.detected_on AND o.pm_update_date <> h.pm_update_date)
    UNION ALL SELECT drug_code, 'repeated' FROM h
        QUALIFY row_number() OVER (PARTITION BY drug_code, run_seq, pm_update_date, detected_on) > 1
)
SELECT drug_code, problem, count(*) AS n_rows FROM problems GROUP BY ALL
"""

# Rows with both dates, numbered chronologically per code, with new-version and revision flags.
TIMELINE_SQL = f"""
SELECT drug_code, pm_update_date, detected_on, row_number() OVER w AS place,
       pm_update_date IS DISTINCT FROM lag(pm_update_date) OVER w AS starts_version,
       coalesce(pm_update_date > max(pm_update_date) OVER (
           w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_revision
FROM (SELECT DISTINCT drug_code, pm_update_date, detected_on, run_seq FROM ({HISTORY_SCAN_SQL}))
WHERE pm_update_date IS NOT NULL AND detected_on IS NOT NULL
WINDOW w AS (PARTITION BY drug_code ORDER BY detected_on, run_seq, pm_update_date)
"""


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's monograph dates with their validity periods (SCD Type 2)."""
    return timeline.build_validity_periods(history_scan(spark, data_dir))


HISTORY_VERSIONS_SQL = f"""
SELECT drug_code, CAST(row_number() OVER w AS INT) AS version_no, pm_update_date,
       detected_on AS valid_from, lead(detected_on) OVER w AS valid_to
FROM ({TIMELINE_SQL}) WHERE starts_version
WINDOW w AS (PARTITION BY drug_code ORDER BY place)
"""


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's recorded monograph date as of every quarter end."""
    calendar = Dataset(spark, data_dir).run_calendar
    return timeline.get_quarter_end_states(history_scan(spark, data_dir), calendar)


STATE_AS_OF_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE)
           AS as_of
    FROM run_calendar
)
SELECT as_of, drug_code, pm_update_date, detected_on,
       CAST(as_of - pm_update_date AS INT) AS age_days
FROM days JOIN ({TIMELINE_SQL}) ON detected_on <= as_of
WHERE as_of = last_day(as_of) AND month(as_of) IN (3, 6, 9, 12)
QUALIFY row_number() OVER (PARTITION BY as_of, drug_code ORDER BY place DESC) = 1
"""


def flapping_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 codes whose date reverts most often, the main source of alert noise."""
    return revision_reports.flapping_codes(history_scan(spark, data_dir))


FLAPPING_CODES_SQL = f"""
WITH v AS ({HISTORY_VERSIONS_SQL}), flaps AS (
    SELECT b.drug_code, count(a.drug_code) AS n_flaps, count(*) AS n_versions,
           max(b.valid_from) FILTER (a.drug_code IS NOT NULL) AS last_flap_on
    FROM v b LEFT JOIN v a ON a.drug_code = b.drug_code AND a.version_no = b.version_no - 2
                          AND a.pm_update_date = b.pm_update_date
    GROUP BY b.drug_code
)
SELECT CAST(row_number() OVER (ORDER BY n_flaps DESC, drug_code) AS INT) AS rank_no, *
FROM flaps WHERE n_flaps > 0
QUALIFY rank_no <= 100
"""


def stale_monographs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watched products per team whose monograph date is unknown or over five years old."""
    data = Dataset(spark, data_dir)
    return stale_by_team(data.watchlist, last_known(spark, data_dir), data.run_calendar)


STALE_MONOGRAPHS_SQL = f"""
SELECT team_id, count(*) AS n_codes, count(*) FILTER (pm_update_date_old IS NULL) AS n_unknown,
       count(*) FILTER ((SELECT max(run_date) FROM run_calendar) - pm_update_date_old > 1826)
           AS n_stale,
       min(pm_update_date_old) AS oldest_date
FROM (SELECT DISTINCT team_id, {CODE} AS drug_code FROM watchlist)
LEFT JOIN ({LAST_KNOWN_SQL}) USING (drug_code)
WHERE team_id IS NOT NULL AND drug_code IS NOT NULL
GROUP BY team_id
"""


def detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by month the lag in days between a monograph's revision and its detection."""
    return revision_reports.detection_lag(history_scan(spark, data_dir))


DETECTION_LAG_SQL = f"""
SELECT CAST(date_trunc('month', detected_on) AS DATE) AS detected_month, count(*) AS n_revisions,
       avg(n_days) AS mean_days,
       list(n_days ORDER BY n_days)[(count(*) + 1) // 2] AS median_days,
       list(n_days ORDER BY n_days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(n_days) AS max_days
FROM (SELECT *, CAST(detected_on - pm_update_date AS INT) AS n_days FROM ({TIMELINE_SQL}))
WHERE is_revision AND n_days >= 0
GROUP BY detected_month
"""


def revision_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days until revision, to tune check frequency."""
    return revision_reports.revision_survival(history_scan(spark, data_dir))


REVISION_SURVIVAL_SQL = f"""
WITH t AS ({TIMELINE_SQL}), spells AS (
    SELECT lead(detected_on) OVER (PARTITION BY drug_code ORDER BY place) AS revised_on,
           coalesce(revised_on, (SELECT max(detected_on) FROM t)) - detected_on AS n_days
    FROM t WHERE place = 1 OR is_revision
), lengths AS (
    SELECT CAST(n_days AS INT) AS spell_days,
           (SELECT count(*) FROM spells s WHERE s.n_days >= spells.n_days) AS n_at_risk,
           count(*) AS n_revised
    FROM spells WHERE revised_on IS NOT NULL GROUP BY n_days
)
SELECT *, product(1 - n_revised / n_at_risk) OVER (ORDER BY spell_days) AS survival FROM lengths
"""


def revision_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monograph revisions by licence holder and year, with subtotals."""
    register = product_register(Dataset(spark, data_dir).responses, fields=("holder",))
    return revision_reports.revision_rollup(history_scan(spark, data_dir), register)


REVISION_ROLLUP_SQL = f"""
WITH revisions AS (
    SELECT drug_code, coalesce(holder, '(unknown)') AS holder,
           CAST(year(pm_update_date) AS INT) AS revision_year
    FROM ({TIMELINE_SQL})
    LEFT JOIN ({PRODUCT_REGISTER_SQL}) ON dpd_url = '{URL_PREFIX}' || drug_code
    WHERE is_revision
)
SELECT CASE WHEN holder IS NOT NULL AND revision_year IS NOT NULL THEN 'holder_year'
            WHEN holder IS NOT NULL THEN 'holder'
            WHEN revision_year IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       holder, revision_year, count(*) AS n_revisions, count(DISTINCT drug_code) AS n_codes
FROM revisions GROUP BY CUBE (holder, revision_year) HAVING count(*) > 0
"""
