"""Compare streaming and batch results across restarts, failures and replayed micro-batches."""

import datetime as dt
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from changewatch.operators.history import last_known, parse_history
from changewatch.plans.history import backfill_history, seed_history
from changewatch.queries.changes import HISTORY_DELTA_SQL
from changewatch.queries.monitor import MONITOR_SCHEDULED_RUNS_SQL
from changewatch.queries.snapshots import SNAPSHOT_PUBLISH_SQL
from changewatch.queries.steps import ORDER_SNAPSHOT_SQL, SNAPSHOT_SINK_SQL
from changewatch.sources.inputs import Dataset, stream_files
from changewatch.sources.store import Store
from changewatch.sources.tables import KeyedTable, RunTable, Table
from changewatch.streaming import fetches, keyed_changes, outbox, runs
from tests.builders import (
    NOON,
    URL_PREFIX,
    A,
    B,
    C,
    calendar,
    calendar_entry,
    change_log,
    line,
    make_lines_df,
    change_log_row,
    observation,
    observations,
    make_page,
    snapshot_line,
    response,
    responses,
    rows,
    watchlist,
)
from tests.comparison import assert_matches_sql
from tests.messy_tables import write_messy_tables

# Expected latest snapshot per file format. CSV reads empty strings back as null.
SNAPSHOT_SQL = {
    "parquet": ORDER_SNAPSHOT_SQL,
    "csv": f"SELECT * EXCLUDE (row_no) FROM ({SNAPSHOT_PUBLISH_SQL})",
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_messy_tables(tmp_path_factory.mktemp("messy"), seed=4))


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the source directory and run a streaming query on it to completion."""
    source_dir = str(tmp_path / "inbox")
    batch_ids = count()

    def run_batch(start_query, df):
        df.repartition(3).write.parquet(f"{source_dir}/{next(batch_ids)}")
        start_query(stream_files(spark, source_dir, df.schema)).awaitTermination()

    return run_batch


@pytest.fixture
def deliver_and_fail(deliver, monkeypatch):
    """Like ``deliver``, but fail right after a write so Spark replays the batch on restart."""

    def run_failing_batch(start_query, df, table_class, method_name):
        original_write = getattr(table_class, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(table_class, method_name, write_then_fail)
            deliver(start_query, df)

    return run_failing_batch


def split_with_overlap(df):
    """Split rows by hash into three overlapping batches, ignoring their original order."""
    bucket = pmod(xxhash64(*df.columns), lit(5))
    return [
        df.filter(bucket.isin(*buckets)) for buckets in ((0, 1), (1, 2, 3), (3, 4, 0))
    ]


@pytest.mark.parametrize("snapshot_format", SNAPSHOT_SQL)
def test_observations_stream_applies_runs_exactly_once(
    spark, tmp_path, data, deliver, deliver_and_fail, snapshot_format
):
    store = Store(spark, str(tmp_path / "store"), snapshot_format)

    def start_query(stream):
        return runs.start_observations_stream(store, stream)

    observations_df = data.observations
    seed_history(store, data.change_log)
    deliver(start_query, observations_df.filter("run_seq < 10"))
    deliver_and_fail(
        start_query, observations_df.filter("run_seq = 10"), RunTable, "write_runs"
    )
    deliver(start_query, observations_df.filter("run_seq > 10"))
    deliver(start_query, observations(store.spark, observation(" ", A, run=99)))
    deliver(start_query, observations_df.filter("drug_code = '7'"))
    runs.apply_observations(store, observations_df.filter("run_seq < 10"))
    assert_matches_sql(store.applied_history.read(), HISTORY_DELTA_SQL, data.folder)
    assert_matches_sql(
        store.snapshot.read(), SNAPSHOT_SQL[snapshot_format], data.folder
    )


def test_pages_stream_applies_runs_exactly_once(store, data, deliver, deliver_and_fail):
    def start_query(stream):
        return runs.start_pages_stream(
            store, stream, lambda: data.watchlist, lambda: data.run_calendar
        )

    seed_history(store, data.change_log)
    deliver_and_fail(
        start_query, data.responses.filter("run_seq <= 5"), Table, "replace"
    )
    deliver(start_query, data.responses.filter("run_seq BETWEEN 6 AND 11"))
    deliver(start_query, data.responses.filter("run_seq > 11 OR attempt = 2"))
    assert_matches_sql(
        store.applied_history.read(), MONITOR_SCHEDULED_RUNS_SQL, data.folder
    )
    assert_matches_sql(store.snapshot.read(), SNAPSHOT_SINK_SQL, data.folder)


def test_observations_split_across_batches_match_single_batch(store, data, deliver):
    seed_history(store, data.change_log)
    for batch_df in split_with_overlap(data.observations):
        deliver(lambda stream: runs.start_observations_stream(store, stream), batch_df)
    assert_matches_sql(store.applied_history.read(), HISTORY_DELTA_SQL, data.folder)
    assert_matches_sql(store.snapshot.read(), SNAPSHOT_SQL["csv"], data.folder)


def test_pages_split_across_batches_match_single_batch(store, data, deliver):
    def start_query(stream):
        return runs.start_pages_stream(
            store, stream, lambda: data.watchlist, lambda: data.run_calendar
        )

    seed_history(store, data.change_log)
    for batch_df in split_with_overlap(data.responses):
        deliver(start_query, batch_df)
    assert_matches_sql(
        store.applied_history.read(), MONITOR_SCHEDULED_RUNS_SQL, data.folder
    )
    assert_matches_sql(store.snapshot.read(), SNAPSHOT_SINK_SQL, data.folder)


def test_late_observation_does_not_overwrite_run_applied_by_another_job(spark, store):
    backfill_history(store, observations(spark, observation("1", A, run=1)))
    runs.apply_observations(
        store, observations(spark, observation("2", B), observation("1", C, 2))
    )
    assert rows(store.applied_history.read(), "run_seq", "drug_code") == [
        (1, "1"),
        (2, "1"),
    ]
    assert rows(store.late_checks.read(), "run_seq", "drug_code") == [(1, "2")]


def test_batch_outcomes_are_scanned_only_twice(spark, tmp_path, store, rows_read):
    records = [response(str(n), make_page(A)) for n in range(2000)]
    responses(spark, *records).write.parquet(path := str(tmp_path / "delivery"))
    inputs = (
        spark.read.parquet(path),
        watchlist(spark, "1"),
        calendar(spark, calendar_entry(1)),
    )
    # One scan of the pages, then two of their outcomes: to list the runs and for the comparison.
    assert 3 <= rows_read(lambda: runs.apply_pages(store, *inputs)) / len(records) < 3.1


def test_excludes_late_and_unscheduled_pages_from_mixed_batch(spark, store):
    def apply_batch(*records):
        calendar_df = calendar(
            spark, *map(calendar_entry, (1, 2, 3, 4)), {"run_date": A}
        )
        runs.apply_pages(
            store, responses(spark, *records), watchlist(spark, "1", None), calendar_df
        )

    backfill_history(store, observations(spark, observation("1", A, run=1)))
    apply_batch()
    apply_batch(response("1", make_page(A), run=9))
    assert not store.received_outcomes.exists()

    unscheduled = response("1", make_page(C), run=9), response(
        "1", make_page(C), run_seq=None
    )
    apply_batch(
        response("1", make_page(B), run=4), response("2", None, run=4), *unscheduled
    )
    apply_batch(
        *[response("1", make_page(B), run=run, response_id=run) for run in (1, 2, 2, 9)]
    )
    assert rows(store.late_outcomes.read(), "run_seq") == [(1,)]
    assert rows(store.received_outcomes.read(), "run_seq") == [(2,), (4,), (4,)]
    assert rows(store.summaries.read(), "run_seq", "changed") == [(2, 1), (4, 0)]
    assert rows(store.applied_history.read(), "run_seq", "pm_update_date") == [
        (1, A),
        (2, B),
    ]
    assert store.received_outcomes.outdated_folders() == []


def test_keyed_state_survives_restarts_and_failures(
    store, data, deliver, deliver_and_fail
):
    def start_query(stream):
        return keyed_changes.start_changes_stream(store, stream)

    observations_df = data.observations
    seed_history(store, data.change_log)
    deliver_and_fail(start_query, observations_df.filter("run_seq < 6"), Table, "add")
    deliver(start_query, observations_df.filter("run_seq BETWEEN 6 AND 9"))
    deliver_and_fail(
        start_query, observations_df.filter("run_seq = 10"), KeyedTable, "upsert"
    )
    deliver(start_query, observations_df.filter("run_seq > 10"))
    assert_matches_sql(
        keyed_changes.read_changes(store), HISTORY_DELTA_SQL, data.folder
    )


def test_keyed_state_ignores_stale_runs_and_never_evicts_keys(spark, store, deliver):
    initial_state_df = last_known(
        parse_history(change_log(spark, change_log_row("1", A)))
    )
    batches = [
        [observation("1", B, run=1), observation("1", None, run=5)],
        [
            observation("1", C, run=5),
            observation("1", C, run=3),
            observation("2", C, run=3),
        ],
        [observation("1", B, run=9000), observation("1", A, run=9001)],
    ]
    for batch in batches:
        deliver(
            lambda stream: keyed_changes.start_changes_stream(
                store, stream, initial_state_df
            ),
            observations(spark, *batch),
        )
    emitted = rows(
        keyed_changes.read_changes(store), "drug_code", "run_seq", "pm_update_date"
    )
    assert emitted == [("1", 1, B), ("1", 9001, A), ("2", 3, C)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, store, data):
    query = fetches.start_outcomes_stream(
        store, data.stream("responses", data.responses.schema)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_outcomes_are_independent_of_arrival_order(
    spark, store, deliver, deliver_and_fail
):
    def start_query(stream):
        return fetches.start_outcomes_stream(store, stream)

    retry = response("1", make_page(B), run=2, attempt=2, response_id=11)
    server_error = response("2", run=2, http_status=503, response_id=12)
    first_attempt = response("1", make_page(A), run=2, response_id=13)
    older_run = response("2", make_page(C), run=1, response_id=14)
    deliver(start_query, responses(spark, retry, server_error))
    deliver_and_fail(
        start_query, responses(spark, first_attempt, older_run), KeyedTable, "upsert"
    )
    deliver(start_query, responses(spark, retry))
    assert rows(store.page_outcomes.read()) == [
        (f"{URL_PREFIX}1", 2, 1, "OK", A),
        (f"{URL_PREFIX}2", 2, None, "FAILED", None),
    ]


def test_health_stream_counts_each_response_exactly_once(
    spark, store, deliver, deliver_and_fail
):
    def start_query(stream):
        return fetches.start_health_stream(store, stream)

    def response_at(minute, **fields):
        fetched_at = NOON + dt.timedelta(minutes=minute)
        return response("1", response_id=minute, fetched_at=fetched_at, **fields)

    first_batch = [
        response_at(0, elapsed_ms=7),
        response_at(15, http_status=503),
        response_at(40),
    ]
    late_batch = [
        response_at(0, elapsed_ms=7),
        response_at(14, http_status=404, elapsed_ms=9),
        response_at(44),
    ]
    deliver(start_query, responses(spark, *first_batch))
    deliver_and_fail(start_query, responses(spark, *late_batch), Table, "add")
    deliver(start_query, responses(spark))
    window_duration = dt.timedelta(minutes=15)
    assert rows(store.fetch_health.read()) == [
        (NOON, 2, 1, 0, 1, 9),
        (NOON + window_duration, 1, 0, 1, 0, None),
        (NOON + 2 * window_duration, 2, 2, 0, 0, None),
    ]
    recomputed_df = spark.read.parquet(store.fetch_health.commits()[0].folder)
    assert rows(recomputed_df, "window_start") == [
        (NOON,),
        (NOON + 2 * window_duration,),
    ]
    assert store.counted_requests.version() == store.fetch_health.version() == 2


def test_writes_each_alert_to_outbox_exactly_once(
    spark, store, deliver, deliver_and_fail
):
    def start_query(stream):
        return outbox.start_snapshots_stream(store, stream)

    flagged = snapshot_line("1", A, flag=1, run=2)
    malformed = line("made-up damage", line_id=9)
    deliver(
        start_query,
        make_lines_df(
            spark, flagged, snapshot_line("2", A), snapshot_line("3", None, flag=1)
        ),
    )
    replayed_df = make_lines_df(
        spark, flagged, snapshot_line("1", A, flag=1, run=1), malformed
    )
    deliver_and_fail(start_query, replayed_df, Table, "add_new")
    deliver(start_query, replayed_df)
    alerts = rows(
        store.alerts.read(), "run_seq", "drug_code", "pm_update_date", "dpd_url"
    )
    assert alerts == [(1, "1", A, f"{URL_PREFIX}1"), (2, "1", A, f"{URL_PREFIX}1")]
    assert rows(store.rejected_lines.read(), "line_id", "reason") == [
        (9, "wrong_field_count")
    ]
    assert store.alerts.version() == 2
