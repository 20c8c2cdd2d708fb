"""Alert selection, team routing and digest rendering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from changewatch import schemas
from changewatch.functions.text import escape_html
from changewatch.operators.changes import changed_rows
from changewatch.operators.scaling import salted_join, with_row_numbers
from changewatch.operators.snapshots import get_flagged_lines
from changewatch.operators.watchlist import clean_codes

ALERTS_PER_DIGEST = 50

TABLE_START = (
    '<table border="1" cellpadding="6" style="border-collapse:collapse;font-family:sans-serif">'
    "<thead><tr><th>Product code</th><th>Monograph date</th><th>Link</th></tr></thead><tbody>"
)
TABLE_END = "</tbody></table>"


def alert_rows(snapshots: DataFrame) -> DataFrame:
    """Return the run, code, date and link of every row flagged as changed."""
    return changed_rows(snapshots).select(*schemas.ALERTS.names)


def published_alerts(lines: DataFrame) -> DataFrame:
    """Return one alert per run and code, taken from its first valid flagged line."""
    first_values = [
        min_by(name, "line_id").alias(name) for name in ("pm_update_date", "dpd_url")
    ]
    return get_flagged_lines(lines).groupBy("run_seq", "drug_code").agg(*first_values)


def with_direct_links(changes: DataFrame) -> DataFrame:
    """Return alerts that link to ``document_link``, falling back to the product page."""
    return changes.select(
        "run_seq",
        "drug_code",
        "pm_update_date",
        coalesce("document_link", "dpd_url").alias("link"),
        isnotnull("document_link").alias("is_direct"),
    )


def _render_table_row() -> Column:
    url = escape_html(col("link"))
    cells = [
        escape_html(col("drug_code")),
        col("pm_update_date").cast("string"),
        concat(lit('<a href="'), url, lit('">'), url, lit("</a>")),
    ]
    filled = [coalesce(cell, lit("")) for cell in cells]
    return concat(lit("<tr><td>"), concat_ws("</td><td>", *filled), lit("</td></tr>"))


def filter_unsent_alerts(alerts: DataFrame, sent_alerts: DataFrame) -> DataFrame:
    """Return the alerts that have not been sent yet. Expects one alert per run and code.

    Late-arriving rows can move a change to an earlier run, so an alert counts as sent if its code
    and date were sent for the same run, or for a later run before the code's next alert.
    """
    next_run = lead("run_seq").over(Window.partitionBy("drug_code").orderBy("run_seq"))
    sent = sent_alerts.select("run_seq", "drug_code", "pm_update_date").toDF(
        "run", "code", "date"
    )
    join_condition = [
        col("drug_code") == col("code"),
        col("pm_update_date").eqNullSafe(col("date")),
        col("run") >= col("run_seq"),
        isnull("next_run") | (col("run") < col("next_run")),
    ]
    return (
        alerts.withColumn("next_run", next_run)
        .join(sent, join_condition, "left_anti")
        .drop("next_run")
    )


def with_digest_numbers(
    alerts: DataFrame, after: Column | int = 0, digest_size: int = ALERTS_PER_DIGEST
) -> DataFrame:
    """Batch each run's alerts, ordered by code, into digests numbered from ``after + 1``.

    An initial run flags every code, so row numbering within a run is distributed across tasks.
    """
    digest_no = floor((col("row_no") - 1) / digest_size).cast("int") + 1 + after
    numbered = with_row_numbers(alerts, ["run_seq"], ["drug_code"])
    return numbered.select(*alerts.columns, digest_no.alias("digest_no"))


def render_digests(alerts: DataFrame) -> DataFrame:
    """Render an HTML table of code, date and ``link`` per run and ``digest_no``, sorted by code."""
    table_rows = sort_array(
        collect_list(struct("drug_code", _render_table_row().alias("html")))
    )
    html = concat(lit(TABLE_START), array_join(table_rows["html"], ""), lit(TABLE_END))
    return alerts.groupBy("run_seq", "digest_no").agg(
        count("*").alias("n_alerts"),
        F.min("drug_code").alias("first_code"),
        F.max("drug_code").alias("last_code"),
        html.alias("html"),
    )


def route_to_teams(changes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Route each change to every team that subscribed to its code on or before the check date."""
    subscriptions = (
        clean_codes(watchlist)
        .filter(isnotnull("team_id"))
        .groupBy("drug_code", "team_id")
        .agg(when(bool_and(isnotnull("added_on")), F.min("added_on")).alias("since"))
    )
    # Keep shards small: each subscription fans out to its code's changes, up to one per run.
    dated_alerts = changes.select(*schemas.ALERTS.names, "checked_on")
    routed = salted_join(subscriptions, dated_alerts, "drug_code", rows_per_shard=5_000)
    was_subscribed = isnull("since") | (col("since") <= col("checked_on"))
    return routed.filter(was_subscribed).select("team_id", *schemas.ALERTS.names)


def missed_alerts(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return alerts missing from each day's last snapshot because a rerun cleared them."""
    day_window = Window.partitionBy("run_date")
    reruns = (
        calendar.join(lines.select("run_seq").distinct(), "run_seq")
        .withColumn("seen_run_seq", F.max("run_seq").over(day_window))
        .withColumn("n_runs", count("*").over(day_window))
        .filter(col("n_runs") > 1)
        .select("run_seq", "run_date", "seen_run_seq")
    )
    alert_keys = ["run_date", "drug_code", "pm_update_date"]
    return (
        get_flagged_lines(lines)
        .filter(isnotnull("pm_update_date"))
        .join(reruns, "run_seq")
        .groupBy(*alert_keys, "seen_run_seq")
        .agg(
            F.min("run_seq").alias("flagged_run_seq"),
            F.max("run_seq").alias("last_flagged"),
        )
        .filter(col("last_flagged") < col("seen_run_seq"))
        .select(*alert_keys, "flagged_run_seq", "seen_run_seq")
    )
