import datetime as dt

import pytest

from changewatch.operators import fetch_reports, scaling
from changewatch.plans.ingest import ingest_responses
from tests.builders import NOON, response, responses, rows


def test_ingest_accounts_for_every_row_and_is_idempotent(spark, store):
    df = responses(
        spark,
        *[response("1", "é", response_id=10)] * 3,
        response("2", ""),
        response("3", http_status=503),
        *[response("4", "x", attempt=7, response_id=20)] * 2,
        response("5", run=2, http_status=None),
    )
    for _ in range(2):
        metrics = rows(ingest_responses(store, df))
        assert metrics == [(1, 7, 3, 1, 3, 2, 2), (2, 1, 0, 1, 0, 0, 0)]
    reasons = rows(store.rejected_responses.read(), "reason")
    assert reasons == [("attempt_out_of_range",), ("no_status_or_error",)]


def test_ingest_scans_input_only_three_times(spark, tmp_path, store, rows_read):
    records = [response(str(n), "x", run=n % 2, response_id=n) for n in range(2000)]
    records += [records[0], response("1", attempt=7, response_id=-1)]
    responses(spark, *records).write.parquet(path := str(tmp_path / "delivery"))
    batch_df = spark.read.parquet(path)
    assert (
        3 <= rows_read(lambda: ingest_responses(store, batch_df)) / len(records) < 3.1
    )


@pytest.mark.parametrize("filter_bits", [1, scaling.FILTER_BITS])
def test_overlapping_batch_inserts_only_new_rows(
    spark, store, monkeypatch, filter_bits
):
    monkeypatch.setattr(scaling, "FILTER_BITS", filter_bits)
    valid = [response(str(n), "x", response_id=n) for n in range(4)]
    invalid = [response(str(n), attempt=0, response_id=n) for n in range(4, 8)]
    ingest_responses(store, responses(spark, *valid[:2], *invalid[:2]))
    overlapping_df = responses(spark, *valid, *invalid, *valid[1:3], *invalid[1:3])
    assert rows(ingest_responses(store, overlapping_df)) == [(1, 12, 4, 4, 4, 4, 4)]
    assert rows(store.responses.read(), "response_id") == [(0,), (1,), (2,), (3,)]
    assert rows(store.rejected_responses.read(), "response_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_ingest_handles_empty_input_and_null_or_reused_ids(spark, store):
    assert rows(ingest_responses(store, responses(spark))) == []
    df = responses(
        spark,
        *[response("1", response_id=None)] * 2,
        response("2", attempt=None, response_id=5),
        response("2", run=2, attempt=None, response_id=5),
        response("3", "x", response_id=6),
        response("3", "x", run=2, response_id=6),
    )
    assert rows(ingest_responses(store, df)) == [
        (1, 4, 1, 1, 2, 1, 1),
        (2, 2, 0, 1, 1, 1, 1),
    ]


def test_backoff_is_longer_for_timeouts_and_zero_for_fallback(spark):
    df = responses(
        spark,
        response("1", attempt=2, http_status=503),
        response("1", attempt=3, http_status=503, error_kind="ReadTimeout"),
        response("1", attempt=4, http_status=504),
        response("1", attempt=6, http_status=503),
    )
    wait_times = rows(fetch_reports.retry_yield(df), "attempt", "wait_seconds")
    assert wait_times == [(2, 8), (3, 15), (4, 0), (6, 0)]


def test_empty_or_healthy_slot_ends_outage_window(spark):
    def after_noon(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    slot_counts = {0: (7, 3), 5: (5, 0), 15: (5, 0), 20: (6, 4), 25: (4, 0)}
    records = [
        response(
            str(n),
            fetched_at=after_noon(minute),
            http_status=503 if n < n_failed else 200,
        )
        for minute, (n_failed, n_succeeded) in slot_counts.items()
        for n in range(n_failed + n_succeeded)
    ]
    assert rows(fetch_reports.outage_windows(responses(spark, *records))) == [
        (after_noon(0), after_noon(10), 15, 12, 7),
        (after_noon(15), after_noon(20), 5, 5, 5),
    ]
