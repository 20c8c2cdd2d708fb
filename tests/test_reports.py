"""Test report edge cases on synthetic rows against hand-computed results."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from changewatch import schemas
from changewatch.queries.catalog import all_queries
from tests.builders import (
    NOTICE,
    URL_PREFIX,
    A,
    B,
    C,
    make_arrow_table,
    calendar_entry,
    change_log_row,
    observation,
    make_page,
    snapshot_line,
    response,
    rows,
    run_day,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on only the given tables and returns sorted rows."""

    def run_report(query_name, **tables):
        for table_name, records in tables.items():
            schema = getattr(schemas, table_name.upper())
            pq.write_table(
                make_arrow_table(schema, records), tmp_path / f"{table_name}.parquet"
            )
        return rows(all_queries()[query_name](spark, str(tmp_path)))

    return run_report


def make_status_observations(code, *statuses):
    return [
        observation(code, A if status == "OK" else None, run, fetch_status=status)
        for run, status in enumerate(statuses, start=1)
        if status
    ]


def test_history_audit(report):
    log_rows = [
        change_log_row("clean", A, A),
        change_log_row(" ", "x"),
        change_log_row("1", "2024-02-30", None),
    ]
    log_rows += [
        change_log_row("2", C, B),
        change_log_row("3", A, dpd_url=f"{URL_PREFIX}13"),
    ]
    log_rows += [
        change_log_row("4", A, C),
        change_log_row("4", A, C),
        change_log_row("4", B, C),
    ]
    assert report("history_audit", change_log=log_rows) == [
        ("", "no_code", 1),
        ("1", "bad_date", 1),
        ("1", "bad_detected_on", 1),
        ("2", "future_date", 1),
        ("3", "wrong_url", 1),
        ("4", "repeated", 1),
        ("4", "same_day_conflict", 3),
    ]


def test_detection_lag_uses_lower_median(report):
    lags = (-1, 0, 2, 7, 31)
    detected_on = dt.date(2024, 6, 30)
    log_rows = [change_log_row(str(lag), A, A) for lag in lags]
    log_rows += [
        change_log_row(str(lag), detected_on - dt.timedelta(lag), detected_on)
        for lag in lags
    ]
    assert report("detection_lag", change_log=log_rows) == [
        (dt.date(2024, 6, 1), 4, 10, 2, 31, 31)
    ]


def test_revision_rollup(report):
    log_rows = [change_log_row("1", day, day) for day in (A, B, C)] + [
        change_log_row("2", day, day) for day in (A, C)
    ]
    product_page = response(
        "1", '<i data-field="brand">X</i><i data-field="holder">Acme</i>'
    )
    assert report("revision_rollup", change_log=log_rows, responses=[product_page]) == [
        ("holder", "(unknown)", None, 1, 1),
        ("holder", "Acme", None, 2, 1),
        ("holder_year", "(unknown)", 2024, 1, 1),
        ("holder_year", "Acme", 2022, 1, 1),
        ("holder_year", "Acme", 2024, 1, 1),
        ("total", None, None, 3, 2),
        ("year", None, 2022, 1, 1),
        ("year", None, 2024, 2, 2),
    ]


def test_monograph_is_stale_after_more_than_1826_days(report):
    log_rows = [change_log_row(str(age), run_day(-age)) for age in (1826, 1827)] + [
        change_log_row("undated", None)
    ]
    watchlist_rows = [
        {"drug_code": code, "team_id": 1} for code in ("1826", "1827", "undated", "new")
    ]
    actual = report(
        "stale_monographs",
        watchlist=watchlist_rows * 2,
        change_log=log_rows,
        run_calendar=[calendar_entry(0)],
    )
    assert actual == [(1, 4, 2, 1, run_day(-1827))]


def test_code_is_overdue_after_more_than_14_days(report):
    checks = [
        observation("14", A, 6),
        observation("15", A, 5),
        observation("15", None, 20),
    ]
    watchlist_rows = [{"drug_code": code} for code in ("14", "15", "never")]
    actual = report("overdue_codes", watchlist=watchlist_rows, observations=checks)
    assert actual == [("15", run_day(5), 15, 1), ("never", None, None, 0)]


def test_streak_requires_three_consecutive_failures(report):
    checks = make_status_observations("two", "FAILED", "FAILED", "OK", "FAILED")
    checks += make_status_observations(
        "closed", "FAILED", None, "HTTP_404", "REQUEST_ERR: X", "NOT_FOUND"
    )
    checks += make_status_observations("open", "OK", "FAILED", "FAILED", "FAILED")
    actual = report("failure_streaks", observations=checks)
    assert actual == [("closed", 1, 4, 3, False), ("open", 2, 4, 3, True)]


def test_status_transitions(report):
    checks = make_status_observations(
        "1", "OK", "OK", None, "FAILED", "OK"
    ) + make_status_observations("once", "FAILED")
    assert report("status_transitions", observations=checks) == [
        ("FAILED", "OK", 1, 1),
        ("OK", "FAILED", 1, 0.5),
        ("OK", "OK", 1, 0.5),
    ]


def test_status_breakdown(report):
    checks = [observation("same", A), observation("same", A), observation("new", B)]
    checks += [
        observation("impossible", None, fetch_status="OK"),
        observation("down", None),
    ]
    actual = report(
        "status_breakdown", observations=checks, change_log=[change_log_row("same", A)]
    )
    assert actual == [(1, "FAILED", 1, 0, 0, 0.25), (1, "OK", 3, 2, 1, 0.75)]


def test_median_error_rate_averages_middle_values_for_even_run_count(report):
    errors_by_run = {1: 0, 2: 1, 3: 2, 4: 8}
    checks = [
        observation(str(code), None if code < errors_by_run[run] else A, run)
        for run in errors_by_run
        for code in range(8)
    ]
    assert report("run_anomalies", observations=checks) == [
        (run, 8, n_errors, n_errors / 8, 1.5 / 8, run == 4)
        for run, n_errors in errors_by_run.items()
    ]


def test_suspect_dates(report):
    pages = [response("1", str(A), attempt=6), response("2", make_page(A, NOTICE))]
    pages += [
        response("3", make_page("2024-02-30")),
        response("4", make_page(run_day(2))),
    ]
    assert report(
        "suspect_dates", responses=[*pages, response("today", make_page(run_day(1)))]
    ) == [
        (1, f"{URL_PREFIX}1", A, True, False, False, False),
        (1, f"{URL_PREFIX}2", A, False, True, False, False),
        (1, f"{URL_PREFIX}3", None, False, False, True, False),
        (1, f"{URL_PREFIX}4", run_day(2), False, False, False, True),
    ]


def test_extraction_regressions(report):
    dates_by_code = {
        "lost": (A, ""),
        "gained": ("", A),
        "changed": (A, B),
        "same": (A, A),
        "too": (B, B),
    }
    pages = [
        response(code, make_page(dates_by_code[code][run]), run)
        for code in dates_by_code
        for run in (0, 1)
    ]
    pages += [
        response("down", make_page(A), run=0),
        response("down", run=1, http_status=404),
    ]
    assert report("extraction_regressions", responses=pages) == [(1, 5, 1, 1, 1, 0.25)]


def test_merged_feed_changes(report):
    pages = [
        response("1", make_page(date), run) for run, date in ((1, B), (3, C), (4, A))
    ]
    checks = [observation("1", B, run=2), observation("1", None, run=3)]
    actual = report(
        "merged_feed_changes",
        responses=pages,
        observations=checks,
        change_log=[change_log_row("1", A)],
    )
    assert actual == [(1, "1", B, A), (4, "1", A, B)]


def test_snapshot_history_reconcile(report):
    snapshot_rows = [
        snapshot_line("both", A, 1),
        snapshot_line("1", A, 1),
        snapshot_line("quiet", A),
    ]
    log_rows = [
        change_log_row("both", A, run=1),
        change_log_row("1", B, run=1),
        change_log_row("unpublished", A, run=2),
    ]
    actual = report(
        "snapshot_history_reconcile", snapshot_lines=snapshot_rows, change_log=log_rows
    )
    assert actual == [(1, "1", A, "snapshot"), (1, "1", B, "history")]


def test_watchlist_coverage(report):
    actual = report(
        "watchlist_coverage",
        watchlist=[{"drug_code": " 7"}, {"drug_code": ""}],
        change_log=[change_log_row("007", None)],
        observations=[observation("007", None)],
        responses=[response("7"), response("", dpd_url="https://other.example/8")],
    )
    assert actual == [
        ("007", False, True, True, False),
        ("7", True, False, False, True),
    ]


def test_url_with_over_two_percent_of_requests_is_hot(report):
    requests = [response("hot")] * 5 + [response(str(code)) for code in range(195)]
    duplicates = [response("0", response_id=6)] * 9
    assert report("approx_hot_urls", responses=requests + duplicates) == [
        (1, f"{URL_PREFIX}hot", 5, 200)
    ]


def test_rule_change_backfill_propagates_to_later_runs(report):
    rule = {
        "rule_id": 1,
        "rule_set": "x",
        "priority": 1,
        "first_anchor": "<b>",
        "date_label": "on",
    }
    actual = report(
        "rule_change_backfill",
        watchlist=[{"drug_code": "1"}],
        responses=[
            response("1", make_page(original_date, f"<b>on {new_rule_date}"), run)
            for run, (original_date, new_rule_date) in enumerate(
                [(A, B), (B, B), (B, C)]
            )
        ],
        change_log=[],
        run_calendar=[calendar_entry(run) for run in range(3)],
        extraction_rules=[rule],
    )
    assert actual == [
        ("x", 0, "1", "update", A, B),
        ("x", 1, "1", "delete", B, None),
        ("x", 2, "1", "insert", None, C),
    ]
