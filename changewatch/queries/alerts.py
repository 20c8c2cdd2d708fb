"""Alert queries."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import alerts
from changewatch.plans.alerting import alert_from_lines, publish_new_alerts
from changewatch.queries.changes import CHANGED_ROWS_SQL, changed_rows
from changewatch.queries.snapshots import SNAPSHOT_IMPORT_SQL
from changewatch.queries.sql_terms import CODE
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store

# The first flagged line for each run and code.
PUBLISHED_ALERTS_SQL = f"""
SELECT run_seq, drug_code, pm_update_date, dpd_url FROM ({SNAPSHOT_IMPORT_SQL})
WHERE has_changed = 1
QUALIFY line_id = min(line_id) OVER (PARTITION BY run_seq, drug_code)
"""


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, date and link of every change in the observed runs."""
    return alerts.alert_rows(changed_rows(spark, data_dir))


ALERT_ROWS_SQL = (
    f"SELECT run_seq, drug_code, pm_update_date, dpd_url FROM ({CHANGED_ROWS_SQL})"
)


def alert_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the latest published snapshot, writing a digest only if something changed."""
    lines = Dataset(spark, data_dir).snapshot_lines
    return alert_from_lines(Store.scratch(spark), lines).drop("run_seq")


ALERT_FLOW_SQL = f"""
SELECT drug_code, pm_update_date, dpd_url FROM ({PUBLISHED_ALERTS_SQL})
WHERE run_seq = (SELECT max(run_seq) FROM snapshot_lines)
"""


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each published run's changes to the outbox as HTML digests, and read them back.

    Each digest contains up to 50 alerts.
    """
    lines = Dataset(spark, data_dir).snapshot_lines
    store = Store.scratch(spark)
    publish_new_alerts(store, alerts.published_alerts(lines))
    return store.digests.read()


def _html_escape_sql(sql_expr: str) -> str:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        sql_expr = f"replace({sql_expr}, '{character}', '{entity}')"
    return sql_expr


ALERT_DIGEST_SQL = f"""
WITH numbered AS (
    SELECT *, {_html_escape_sql("drug_code")} AS code, {_html_escape_sql("dpd_url")} AS url,
           row_number() OVER (PARTITION BY run_seq ORDER BY drug_code) AS n
    FROM ({PUBLISHED_ALERTS_SQL})
)
SELECT run_seq, CAST((n + 49) // 50 AS INT) AS digest_no, count(*) AS n_alerts,
       min(drug_code) AS first_code, max(drug_code) AS last_code,
       '{alerts.TABLE_START}'
       || string_agg(concat('<tr><td>', code, '</td><td>', pm_update_date, '</td><td>',
                            '<a href="' || url || '">' || url || '</a>', '</td></tr>'),
                     '' ORDER BY n)
       || '{alerts.TABLE_END}' AS html
FROM numbered GROUP BY run_seq, digest_no
"""


def team_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each change only to the teams that were watching the product at the time."""
    return alerts.route_to_teams(
        changed_rows(spark, data_dir), Dataset(spark, data_dir).watchlist
    )


TEAM_ALERTS_SQL = f"""
SELECT DISTINCT team_id, run_seq, drug_code, pm_update_date, dpd_url
FROM ({CHANGED_ROWS_SQL})
JOIN (SELECT * REPLACE ({CODE} AS drug_code) FROM watchlist) USING (drug_code)
WHERE team_id IS NOT NULL AND (added_on IS NULL OR added_on <= checked_on)
"""


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that a daily consumer missed because a same-day rerun cleared their flags."""
    dataset = Dataset(spark, data_dir)
    return alerts.missed_alerts(dataset.snapshot_lines, dataset.run_calendar)


MISSED_ALERTS_SQL = f"""
WITH published AS (
    SELECT run_seq, run_date, max(run_seq) OVER (PARTITION BY run_date) AS seen_run_seq
    FROM run_calendar WHERE run_seq IN (SELECT run_seq FROM snapshot_lines)
), flagged AS (
    SELECT * FROM ({SNAPSHOT_IMPORT_SQL}) JOIN published USING (run_seq)
    WHERE has_changed = 1 AND pm_update_date IS NOT NULL
)
SELECT run_date, drug_code, pm_update_date, min(run_seq) AS flagged_run_seq, seen_run_seq
FROM flagged
ANTI JOIN (SELECT * FROM flagged WHERE run_seq = seen_run_seq)
    USING (run_date, drug_code, pm_update_date)
GROUP BY ALL
"""
