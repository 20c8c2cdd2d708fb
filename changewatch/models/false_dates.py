"""Classify whether a page's monograph date is genuine or would raise a false alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, isnotnull, when

from changewatch.config import DEFAULT_RULES, Rules
from changewatch.functions import pages
from changewatch.functions.dates import parse_date
from changewatch.functions.statuses import attempt_date_text
from changewatch.models.logistic import fit_probability
from changewatch.models.reviews import is_held_out, page_labels
from changewatch.operators.responses import filter_ok_responses
from changewatch.operators.scaling import with_pushdown_barrier, salted_join
from changewatch.sources.scratch import materialize

FEATURES = (
    "no_date",
    "from_fallback",
    "outside_section",
    "has_later_edition",
    "has_notice",
    "in_future",
    "behind_earlier_run",
)


def page_features(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per HTTP 200 response, with flags describing how its date was extracted."""
    lowercase_body = col("lowered")
    date = col("date")
    parsed = with_pushdown_barrier(
        filter_ok_responses(responses).withColumn(
            "date_text", attempt_date_text(rules)
        ),
        date=parse_date(col("date_text")),
        section_dates=pages.extract_labelled_dates(
            pages.extract_monograph_section(lowercase_body, rules), rules
        ),
    )
    page_flags = parsed.select(
        "response_id",
        "run_seq",
        "dpd_url",
        date,
        date.isNull().alias("no_date"),
        (col("attempt") == rules.fallback_attempt).alias("from_fallback"),
        (~array_contains("section_dates", date)).alias("outside_section"),
        (array_max("section_dates") > date).alias("has_later_edition"),
        pages.has_notice(lowercase_body, rules).alias("has_notice"),
        (date > col("fetched_at").cast("date")).alias("in_future"),
    )
    base_features = materialize(page_flags.distinct(), "page-facts")

    # A stale page has an older date than one seen for the same URL in a previous run.
    join_keys = ["dpd_url", "run_seq"]
    history_window = (
        Window.partitionBy("dpd_url")
        .orderBy("run_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_plausible = ~(col("outside_section") | col("in_future"))
    previous_max_dates = (
        base_features.groupBy(join_keys)
        .agg(F.max(when(is_plausible, date)).alias("shown"))
        .select(*join_keys, F.max("shown").over(history_window).alias("shown_before"))
    )
    return (
        salted_join(base_features, previous_max_dates, join_keys)
        .withColumn("behind_earlier_run", date < col("shown_before"))
        .select("response_id", "run_seq", *FEATURES)
        .fillna(False)
    )


def score_pages(
    responses: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
    held_out_runs: int = 2,
) -> DataFrame:
    """Train on reviewed pages from older runs and score every page in the latest runs."""
    held_out = is_held_out(responses, held_out_runs)
    labels = page_labels(reviews)
    examples = materialize(
        page_features(responses, rules)
        .join(labels, "response_id", "left")
        .filter(held_out | isnotnull("label")),
        "page-features",
    )
    probability = fit_probability(examples.filter(~held_out), FEATURES, "label")
    return examples.filter(held_out).select(
        "response_id", "label", probability.alias("p_genuine")
    )
