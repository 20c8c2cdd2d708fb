"""Per-code history timelines: validity periods, revisions and point-in-time state.

Only rows with both dates are used, ordered by detection date, run and monograph date.

The log can be heavily skewed towards one code, so no window here spans all rows of a code. Rows
are grouped into *postings*: the rows one run logged for one code on one day. Within a posting,
rows are ordered by monograph date. The per-code window runs over one small summary row per
posting, so its size is bounded by the run calendar, and the result is joined back to the postings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from changewatch.functions.dates import quarter_end, quarter_number

_POSTING_KEY = ["drug_code", "detected_on", "run_seq"]


def filter_dated_rows(history: DataFrame) -> DataFrame:
    """Return the rows of a typed history that have both dates and a run number."""
    is_dated = (
        isnotnull("pm_update_date") & isnotnull("detected_on") & isnotnull("run_seq")
    )
    return history.select(*_POSTING_KEY, "pm_update_date").filter(is_dated)


def _group_by_posting(history: DataFrame) -> DataFrame:
    """Return one row per posting, with a sorted array of its distinct dates."""
    dates = sort_array(collect_set("pm_update_date"))
    return filter_dated_rows(history).groupBy(_POSTING_KEY).agg(dates.alias("dates"))


def _summarize_postings(postings: DataFrame) -> DataFrame:
    return postings.select(
        *_POSTING_KEY,
        array_min("dates").alias("least"),
        array_max("dates").alias("greatest"),
        size("dates").alias("n_dates"),
    )


def _timeline_window() -> WindowSpec:
    return Window.partitionBy("drug_code").orderBy("detected_on", "run_seq")


def _over_preceding_rows(aggregate: Column) -> Column:
    return aggregate.over(_timeline_window().rowsBetween(Window.unboundedPreceding, -1))


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods, starting a new version whenever a code's date changes.

    ``valid_to`` is exclusive, and null for the current version.
    """
    postings = _group_by_posting(history)
    repeats_previous = (
        col("least").eqNullSafe(lag("greatest").over(_timeline_window())).cast("int")
    )
    n_new_versions = col("n_dates") - col("n_restated")
    version_offsets = (
        _summarize_postings(postings)
        .withColumn("n_restated", repeats_previous)
        .filter(n_new_versions > 0)
        .select(
            *_POSTING_KEY,
            "n_restated",
            "greatest",
            coalesce(_over_preceding_rows(F.sum(n_new_versions)), lit(0)).alias(
                "n_before"
            ),
            lead("detected_on").over(_timeline_window()).alias("next_posted_on"),
        )
    )
    index = col("index") - col("n_restated")
    date = col("pm_update_date")
    valid_to = when(date == col("greatest"), col("next_posted_on"))
    return (
        postings.join(version_offsets, _POSTING_KEY)
        .select("*", posexplode_outer("dates").alias("index", "pm_update_date"))
        .filter(index >= 0)
        .select(
            "drug_code",
            (col("n_before") + index + 1).cast("int").alias("version_no"),
            date,
            col("detected_on").alias("valid_from"),
            valid_to.otherwise(col("detected_on")).alias("valid_to"),
        )
    )


def get_editions(history: DataFrame) -> DataFrame:
    """Return each code's first row and its revisions, distinguished by ``is_revision``.

    A revision has a later date than all preceding rows. Repeated or earlier dates are ignored.
    """
    postings = _group_by_posting(history)
    previous_max = col("record")
    new_max_postings = (
        _summarize_postings(postings)
        .withColumn("record", _over_preceding_rows(F.max("greatest")))
        .filter(previous_max.isNull() | (col("greatest") > previous_max))
        .select(*_POSTING_KEY, previous_max)
    )
    return (
        postings.join(new_max_postings, _POSTING_KEY)
        .select("*", posexplode_outer("dates").alias("index", "pm_update_date"))
        .filter(previous_max.isNull() | (col("pm_update_date") > previous_max))
        .select(
            "drug_code",
            "pm_update_date",
            "detected_on",
            (previous_max.isNotNull() | (col("index") > 0)).alias("is_revision"),
        )
    )


def get_revisions(history: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_editions`, excluding each code's first."""
    return get_editions(history).filter("is_revision").drop("is_revision")


def get_quarter_end_states(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each code's last known date as of every quarter end within the run calendar.

    Only a code's last row in a quarter can be current at quarter end. Each such row is
    forward-filled until the quarter of the next, which avoids joining codes with calendar days.
    """
    first_quarter = calendar.select(quarter_number(F.min("run_date"))).scalar()
    last_quarter = calendar.select(
        quarter_number(date_add(F.max("run_date"), 1)) - 1
    ).scalar()
    quarter = col("quarter")
    next_quarter = lead(quarter).over(Window.partitionBy("drug_code").orderBy(quarter))
    return (
        filter_dated_rows(history)
        .withColumn(
            "quarter", greatest(quarter_number(col("detected_on")), first_quarter)
        )
        .groupBy("drug_code", quarter)
        .agg(F.max(struct("detected_on", "run_seq", "pm_update_date")).alias("known"))
        .withColumn("last", last_quarter)
        .filter(quarter <= col("last"))
        .withColumn("until", coalesce(next_quarter - 1, col("last")))
        .select(
            "drug_code", "known.*", explode(sequence(quarter, "until")).alias("quarter")
        )
        .select(
            quarter_end(quarter).alias("as_of"),
            "drug_code",
            "pm_update_date",
            "detected_on",
            datediff(quarter_end(quarter), "pm_update_date").alias("age_days"),
        )
    )
