from pathlib import Path
from xml.etree import ElementTree

import pytest

from changewatch import schemas
from changewatch.operators import alerts
from changewatch.plans.alerting import alert_from_lines, alert_on_backlog
from changewatch.plans.history import backfill_history
from tests.builders import (
    A,
    B,
    calendar,
    calendar_entry,
    line,
    make_lines_df,
    observation,
    observations,
    snapshot_line,
    rows,
    run_day,
    watchlist,
)


def parse_html_rows(html):
    return ElementTree.fromstring(html).findall("tbody/tr")


def collect_digests(alerts_df):
    renamed_df = alerts_df.withColumnRenamed("dpd_url", "link")
    return alerts.render_digests(alerts.with_digest_numbers(renamed_df)).collect()


def test_values_are_escaped_and_nulls_are_empty_cells(spark):
    code = '<b>&"'
    url = 'https://registry.example/?a=1&b="<2>"'
    alerts_df = spark.createDataFrame(
        [(1, code, A, url), (1, "z", None, None)], schemas.ALERTS
    )
    (digest,) = collect_digests(alerts_df)
    assert (digest.first_code, digest.last_code) == (code, "z")
    first, second = parse_html_rows(digest.html)
    assert [first[0].text, first[1].text, first[2][0].get("href")] == [
        code,
        str(A),
        url,
    ]
    assert ["".join(cell.itertext()) for cell in second] == ["z", "", ""]


def test_each_alert_appears_in_one_digest_in_sorted_order(spark, as_if_large):
    codes = {
        run: sorted(str(n) for n in range(size))
        for run, size in ((1, 1001), (2, 50), (3, 1))
    }
    records = [(run, code, A, "u") for run in codes for code in reversed(codes[run])]
    digests = collect_digests(spark.createDataFrame(records, schemas.ALERTS))
    assert len(digests) == 21 + 1 + 1
    for digest in digests:
        expected = codes[digest.run_seq][(digest.digest_no - 1) * 50 :][:50]
        assert [row[0].text for row in parse_html_rows(digest.html)] == expected
        assert digest[2:5] == (len(expected), expected[0], expected[-1])


def test_digest_is_written_only_if_latest_run_has_changes(spark, store):
    lines = [
        snapshot_line("1", A, flag=1, run=1),
        snapshot_line("1", A, run=2),
        line("damaged", run=2),
    ]
    assert alert_from_lines(store, make_lines_df(spark, *lines)).isEmpty()
    assert list(Path(store.digests.path).rglob("part-*")) == []
    assert rows(store.rejected_lines.read(), "line_text") == [("damaged",)]

    for _ in range(2):
        alert_from_lines(
            store, make_lines_df(spark, *lines, snapshot_line("1", B, flag=1, run=3))
        )
    assert rows(store.digests.read(), "run_seq", "n_alerts") == [(3, 1)]


def test_late_change_in_already_alerted_run_gets_new_digest(spark, store):
    records = [observation("1", A, run=1), observation("1", B, run=2)]
    backfill_history(store, observations(spark, *records))
    assert alert_on_backlog(store).count() == 2
    backfill_history(store, observations(spark, *records, observation("2", A, run=1)))
    assert rows(alert_on_backlog(store), "run_seq", "drug_code") == [(1, "2")]
    digests = rows(
        store.digests.read(), "run_seq", "digest_no", "n_alerts", "first_code"
    )
    assert digests == [(1, 1, 1, "1"), (1, 2, 1, "2"), (2, 1, 1, "1")]
    assert store.digests.commits()[0].runs == {1}
    assert alert_on_backlog(store).isEmpty()
    assert store.digests.version() == store.alerts.version() == 2


def test_change_backfilled_to_earlier_run_is_not_alerted_twice(spark, store):
    records = [observation("1", A, run=4), observation("2", A, run=4)]
    backfill_history(store, observations(spark, *records))
    alert_on_backlog(store)
    late = [
        observation("1", A, run=1),
        observation("2", A, run=1),
        observation("2", B, run=2),
    ]
    backfill_history(store, observations(spark, *records, *late))
    assert rows(alert_on_backlog(store), "run_seq", "drug_code") == [(1, "2"), (2, "2")]


def test_interrupted_digest_write_completes_on_retry(spark, store, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    backfill_history(store, observations(spark, observation("1", A)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.digests, "add", raise_interrupted)
        alert_on_backlog(store)
    alert_on_backlog(store)
    assert rows(store.digests.read(), "digest_no", "first_code") == [(1, "1")]
    assert store.alerts.read().count() == 1


def test_changes_are_routed_to_teams_from_watchlist_added_date(spark):
    listings = [
        (1, run_day(1)),
        (1, run_day(9)),
        (2, run_day(2)),
        (3, run_day(2)),
        (3, None),
    ]
    entries = [
        {"drug_code": " 7", "team_id": team, "added_on": day} for team, day in listings
    ]
    routed_df = alerts.route_to_teams(
        observations(spark, observation("7", A, run=1)), watchlist(spark, *entries, "7")
    )
    assert rows(routed_df, "team_id") == [(1,), (3,)]


def test_alert_is_missed_if_absent_from_last_run_of_day(spark):
    lines_df = make_lines_df(
        spark,
        *[
            snapshot_line("cleared", A, flag, run)
            for run, flag in ((1, 1), (2, 1), (3, 0))
        ],
        *[snapshot_line("repeated", A, 1, run) for run in (1, 3)],
    )
    calendar_df = calendar(spark, *[calendar_entry(run, B) for run in (1, 2, 3, 4)])
    assert rows(alerts.missed_alerts(lines_df, calendar_df)) == [
        (B, "cleared", A, 1, 3)
    ]
