"""List and filter runs.

The schedule has one or two runs a day regardless of how many products are watched, so a list of
runs is small enough to collect and embed in a query plan as literals for predicate pushdown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    inline,
    lit,
    make_dt_interval,
    map_from_entries,
    struct,
    try_element_at,
)

from changewatch.config import Run
from changewatch.functions.dates import date_literal


def get_run_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``run_seq`` values in ascending order."""
    return sorted(row.run_seq for row in df.select("run_seq").distinct().collect())


def get_scheduled_runs(calendar: DataFrame) -> list[Run]:
    """Return all runs in the calendar, in no particular order."""
    return list({Run(*row) for row in calendar.select("run_seq", "run_date").collect()})


def get_captured_runs(responses: DataFrame, calendar: DataFrame) -> list[Run]:
    """Return the scheduled runs that have responses, in ascending order."""
    captured = calendar.join(
        responses.select("run_seq").distinct(), "run_seq", "left_semi"
    )
    return sorted(
        {Run(*row) for row in captured.select("run_seq", "run_date").collect()}
    )


def get_observed_runs(checks: DataFrame) -> list[Run]:
    """Return the runs in ``checks`` in ascending order, each dated by its earliest check."""
    run_dates = checks.groupBy("run_seq").agg(F.min("checked_on"))
    return sorted(Run(*row) for row in run_dates.collect())


def filter_by_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Filter to the given runs. The predicate allows partition pruning and row group skipping."""
    return df.filter(col("run_seq").isin([run.run_seq for run in runs]))


def latest_run_subquery(df: DataFrame) -> Column:
    """Return the maximum ``run_seq`` as a scalar subquery."""
    return df.select(F.max("run_seq")).scalar()


def explode_runs(runs: Sequence[Run]) -> Column:
    """Return a generator that explodes a row into one per run (``run_seq``, ``checked_on``)."""
    structs = [struct(lit(run.run_seq), date_literal(run.run_date)) for run in runs]
    return inline(
        array(*structs).cast("array<struct<run_seq: bigint, checked_on: date>>")
    )


def lookup_run_date(runs: Sequence[Run]) -> Column:
    """Look up the date of each row's run, which must be in ``runs``."""
    pairs = [
        value
        for run in runs
        for value in (lit(run.run_seq), date_literal(run.run_date))
    ]
    return create_map(*pairs).cast("map<bigint, date>")[col("run_seq")]


def arrived_within(calendar: DataFrame, hours: int) -> Column:
    """Check whether a row was received no more than ``hours`` after its run started.

    Evaluates to null if the run is not in the calendar.
    """
    starts = calendar.groupBy("run_seq").agg(F.min("started_at"))
    start_by_run = starts.select(map_from_entries(collect_list(struct("*")))).scalar()
    started_at = try_element_at(start_by_run, col("run_seq"))
    return col("received_at") <= started_at + make_dt_interval(hours=lit(hours))
