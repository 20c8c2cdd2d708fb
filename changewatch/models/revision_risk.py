"""Predict which monographs are likely to be revised soon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    when,
)

from changewatch.models.logistic import fit_probability
from changewatch.operators import timeline
from changewatch.sources.scratch import materialize

FEATURES = ("revisions_so_far", "time_watched", "edition_age")


def score_codes(history: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Return each code's revision probability and actual outcome for the last ``horizon_days``.

    The history is split into periods of that length, counting back from its latest date. Each
    example holds a drug code's features as of the start of a period, labelled by whether it was
    revised in that period. The final period is held out from training to prevent leakage. Periods
    with no history rows are treated as monitoring gaps and produce no examples.
    """
    dated_history = timeline.filter_dated_rows(history)
    latest_date = dated_history.select(F.max("detected_on")).scalar()
    periods_ago = floor(datediff(latest_date, "detected_on") / horizon_days)
    periods = sorted(
        index for (index,) in dated_history.select(periods_ago).distinct().collect()
    )
    period = col("period")
    cutoff = col("cutoff")
    detected_on = col("detected_on")
    known_at_cutoff = detected_on <= cutoff
    is_revision = col("is_revision")

    def log_periods_since(start: Column) -> Column:
        return log1p(greatest(datediff(cutoff, start), lit(0)) / horizon_days)

    examples = materialize(
        timeline.get_editions(history)
        .withColumn("period", explode(lit(periods or [0])))
        .withColumn("cutoff", date_sub(latest_date, (period + 1) * horizon_days))
        .filter(detected_on <= date_add(cutoff, horizon_days))
        .groupBy("drug_code", period, cutoff)
        .agg(
            bool_or(known_at_cutoff).alias("was_known"),
            log1p(count_if(known_at_cutoff & is_revision)).alias("revisions_so_far"),
            log_periods_since(F.min(detected_on)).alias("time_watched"),
            log_periods_since(
                F.max(when(known_at_cutoff, col("pm_update_date")))
            ).alias("edition_age"),
            bool_or(~known_at_cutoff & is_revision).cast("int").alias("was_revised"),
        )
        .filter("was_known"),
        "code-periods",
    )
    probability = fit_probability(examples.filter(period > 0), FEATURES, "was_revised")
    test_examples = examples.filter(period == 0)
    return test_examples.select(
        "drug_code", "was_revised", probability.alias("p_revised")
    )
