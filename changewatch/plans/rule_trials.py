"""Backtest alternative date rules on all captured pages to see their effect before adopting them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.functions.statuses import NO_E_PM, NOT_FOUND, OK, OK_FALLBACK
from changewatch.operators.changes import detect_changes, history_corrections
from changewatch.operators.checks import requested_checks
from changewatch.operators.extraction import apply_rule_sets
from changewatch.operators.history import last_known
from changewatch.operators.runs import filter_by_runs
from changewatch.sources.scratch import materialize
from changewatch.sources.store import Store


def evaluate_rule_sets(
    store: Store,
    watchlist: DataFrame,
    responses: DataFrame,
    runs: Sequence[Run],
    rule_table: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store the history each rule set would produce, and return its diff from the current rules.

    Both histories start from the imported log. The same attempt determines a check under every
    rule set, and the fallback accepts any date, so only regular pages are reparsed. The only store
    table written is ``trial_history``.
    """
    checks = materialize(requested_checks(watchlist, responses, runs, rules), "checks")
    rule_set_names = rule_table.select(collect_set("rule_set")).scalar()

    def replicate_per_rule_set(df: DataFrame) -> DataFrame:
        with_names = df.withColumn("names", rule_set_names)
        return with_names.select(*df.columns, explode("names").alias("rule_set"))

    def build_history(df: DataFrame, *partition_cols: str) -> DataFrame:
        changes = detect_changes(
            df, last_known(store.imported_history.read()), partition_cols
        )
        renamed = changes.withColumnRenamed("checked_on", "detected_on")
        return renamed.select(*partition_cols, *schemas.HISTORY.names)

    status = col("fetch_status")
    regular_checks = checks.filter(status.isin(OK, NO_E_PM, NOT_FOUND)).drop(
        "pm_update_date"
    )
    reparsed_checks = regular_checks.join(
        apply_rule_sets(filter_by_runs(responses, runs), rule_table), "response_id"
    )
    fallback_checks = replicate_per_rule_set(checks.filter(status == OK_FALLBACK))
    trial_checks = reparsed_checks.select(fallback_checks.columns).union(
        fallback_checks
    )
    store.trial_history.replace(build_history(trial_checks, "rule_set"))
    baseline = replicate_per_rule_set(build_history(checks))
    differences = history_corrections(
        baseline, store.trial_history.read(), ["rule_set"]
    )
    return differences.drop("detected_on", "dpd_url")
