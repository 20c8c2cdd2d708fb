"""Statistics on monograph revisions and their detection lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lead,
    lit,
    product,
    row_number,
    stack,
    trunc,
    when,
)

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.operators import timeline
from changewatch.operators.watchlist import with_page_code

UNKNOWN_HOLDER = "(unknown)"


def flapping_codes(history: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank codes by how often their date reverts to its value from two versions earlier."""
    date_window = Window.partitionBy("drug_code", "pm_update_date").orderBy(
        "version_no"
    )
    is_flap = col("version_no") - F.lag("version_no").over(date_window) == 2
    sort_order = [desc("n_flaps"), asc("drug_code")]
    return (
        timeline.build_validity_periods(history)
        .withColumn("flap_on", when(is_flap, col("valid_from")))
        .groupBy("drug_code")
        .agg(
            count("flap_on").alias("n_flaps"),
            count("*").alias("n_versions"),
            F.max("flap_on").alias("last_flap_on"),
        )
        .filter(col("n_flaps") > 0)
        .orderBy(sort_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(sort_order)).alias("rank_no"), "*")
    )


def detection_lag(history: DataFrame) -> DataFrame:
    """Summarize the days from revision to detection, per month.

    Quantiles are exact, computed from cumulative counts per lag.
    """
    lag, n = col("lag"), col("count")
    window = Window.partitionBy("detected_month")

    def quantile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, lag))

    return (
        timeline.get_revisions(history)
        .withColumn("lag", datediff("detected_on", "pm_update_date"))
        .filter(lag >= 0)
        .groupBy(trunc("detected_on", "month").alias("detected_month"), lag)
        .count()
        .withColumns(
            {
                "up_to": F.sum(n).over(window.orderBy(lag)),
                "total": F.sum(n).over(window),
            }
        )
        .groupBy("detected_month")
        .agg(
            F.sum(n).alias("n_revisions"),
            (F.sum(lag * n) / F.sum(n)).alias("mean_days"),
            quantile(50).alias("median_days"),
            quantile(90).alias("p90_days"),
            F.max(lag).alias("max_days"),
        )
    )


def revision_survival(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the time until the next edition is detected.

    Editions not yet revised are right-censored at the log's last detection date. The cumulative
    windows process one row per distinct duration in days.
    """
    end_date = timeline.filter_dated_rows(history).select(F.max("detected_on")).scalar()
    next_date = lead("detected_on").over(
        Window.partitionBy("drug_code").orderBy("detected_on")
    )
    daily_editions = (
        timeline.get_editions(history)
        .groupBy("drug_code", "detected_on")
        .count()
        .withColumn("revised_on", next_date)
        .withColumn("length", datediff(coalesce("revised_on", end_date), "detected_on"))
    )

    # When a code has several editions on one day, all but the last have a duration of 0 days.
    n_same_day = col("count") - 1
    durations = daily_editions.select(
        stack(
            lit(2),
            *("length", lit(1).cast("bigint"), isnotnull("revised_on").cast("bigint")),
            *(lit(0), n_same_day, n_same_day),
        ).alias("spell_days", "n_spells", "n_revised")
    )
    at_risk = F.sum("n_spells").over(Window.orderBy(desc("spell_days")))
    survival_prob = 1 - col("n_revised") / col("n_at_risk")
    return (
        durations.groupBy("spell_days")
        .agg(F.sum("n_spells").alias("n_spells"), F.sum("n_revised").alias("n_revised"))
        .select("spell_days", at_risk.alias("n_at_risk"), "n_revised")
        .filter(col("n_revised") > 0)
        .withColumn(
            "survival", product(survival_prob).over(Window.orderBy("spell_days"))
        )
    )


def revision_rollup(
    history: DataFrame, register: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count revisions and revised codes by licence holder and year, with subtotals and a total.

    Each code has one holder, so no distinct aggregate is needed: a code counts once in each of its
    years, and only its first year counts toward totals across years.
    """
    year = col("revision_year")
    holder = col("holder")
    holders = with_page_code(register, rules).select("drug_code", holder)
    code_year_counts = (
        timeline.get_revisions(history)
        .groupBy("drug_code", F.year("pm_update_date").alias("revision_year"))
        .count()
        .withColumn(
            "is_first_year", year == F.min(year).over(Window.partitionBy("drug_code"))
        )
        .join(holders, "drug_code", "left")
        .fillna({"holder": UNKNOWN_HOLDER})
    )
    grains = lit(["holder_year", "holder", "year", "total"])
    n_codes = when(grouping(year) == 0, count("*")).otherwise(count_if("is_first_year"))
    return (
        code_year_counts.cube(holder, year)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("count").alias("n_revisions"),
            n_codes.alias("n_codes"),
        )
        .filter(col("n_revisions") > 0)
        .select("grain", holder, year, "n_revisions", "n_codes")
    )
