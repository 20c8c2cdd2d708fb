import csv
import datetime as dt
from pathlib import Path

import pytest

from changewatch.operators import history, revision_reports, timeline
from changewatch.operators.checks import is_late
from changewatch.plans import history as jobs
from changewatch.sources.inputs import Dataset
from changewatch.sources.store import Store
from tests.builders import (
    NOON,
    A,
    B,
    C,
    calendar,
    calendar_entry,
    change_log,
    change_log_row,
    observation,
    observations,
    rows,
    run_day,
)
from tests.messy_tables import write_messy_tables


def make_typed_history(spark, *records):
    return history.parse_history(change_log(spark, *records))


def make_daily_log_rows(code, *dates):
    return [
        change_log_row(code, date, run_day(run), run) for run, date in enumerate(dates)
    ]


def test_last_known_date_comes_from_latest_record(spark):
    history_df = make_typed_history(
        spark,
        *make_daily_log_rows("moved back", B, A),
        change_log_row("same day", B, run=1),
        change_log_row("same day", A, run=2),
        change_log_row("same run", None),
        change_log_row("same run", A),
        change_log_row("bad day", A, "soon"),
        change_log_row("bad day", B),
    )
    assert rows(history.last_known(history_df), "pm_update_date_old") == [(A,)] * 4
    dated_first_df = history.last_known(history_df, undated_wins=False).filter(
        "drug_code = 'bad day'"
    )
    assert rows(dated_first_df, "pm_update_date_old") == [(B,)]


def test_applied_history_takes_precedence_over_imported_history(spark):
    imported_df = make_typed_history(spark, change_log_row("1", A, None, run=99))
    applied_df = make_typed_history(spark, change_log_row("1", B))
    assert rows(history.last_known(imported_df, applied_df), "pm_update_date_old") == [
        (B,)
    ]


def test_validity_periods_are_contiguous_and_keep_same_day_versions(spark):
    history_df = make_typed_history(
        spark,
        *make_daily_log_rows("1", A, A, A, A),
        change_log_row("1", B, run_day(2), 2),
    )
    assert rows(timeline.build_validity_periods(history_df).drop("drug_code")) == [
        (1, A, run_day(0), run_day(2)),
        (2, B, run_day(2), run_day(3)),
        (3, A, run_day(3), None),
    ]
    same_day_df = make_typed_history(
        spark, change_log_row("1", A, C), change_log_row("1", B, C)
    )
    assert rows(
        timeline.build_validity_periods(same_day_df), "valid_from", "valid_to"
    ) == [(C, None), (C, C)]


def test_only_new_max_date_counts_as_revision(spark):
    history_df = make_typed_history(spark, *make_daily_log_rows("1", B, A, B, C, A, C))
    assert rows(timeline.get_revisions(history_df)) == [("1", C, run_day(3))]


def test_flapping_counts_reverts_to_previous_version(spark):
    history_df = make_typed_history(
        spark,
        *make_daily_log_rows("1", A, B, B, A, B),
        *make_daily_log_rows("2", A, B, C, A),
    )
    assert rows(revision_reports.flapping_codes(history_df)) == [
        (1, "1", 2, 4, run_day(4))
    ]


def test_survival_counts_censored_versions_as_at_risk(spark):
    history_df = make_typed_history(
        spark, *make_daily_log_rows("1", A, B, B, C), *make_daily_log_rows("2", A)
    )
    assert rows(revision_reports.revision_survival(history_df)) == [
        (1, 3, 1, pytest.approx(2 / 3)),
        (2, 2, 1, pytest.approx(1 / 3)),
    ]


def test_quarter_end_states_include_calendar_boundaries(spark):
    june = dt.date(2024, 6, 30)
    september = dt.date(2024, 9, 30)
    history_df = make_typed_history(
        spark,
        change_log_row("1", A, A),
        change_log_row("1", C, september),
        change_log_row("2", A, "2024-10-01"),
    )
    calendar_df = calendar(spark, calendar_entry(1, june), calendar_entry(2, september))
    states_df = timeline.get_quarter_end_states(history_df, calendar_df)
    assert rows(states_df, "as_of", "pm_update_date") == [(june, A), (september, C)]


def test_imports_hand_edited_csv_by_column_name(store, tmp_path):
    # Synthetic data formatted like a spreadsheet's CSV export.
    path = tmp_path / "log.csv"
    path.write_bytes(
        "\N{BYTE ORDER MARK}detected_on,owner,drug_code,pm_update_date\r\n"
        '2024-05-06," a ""b"",\nc\\", 007 ,2020-01-02\r\n'
        "2024-5-6,,8\r\n"
        "2024-05-06,nobody, ,2020-01-02\r\n".encode()
    )
    for _ in range(2):
        imported_df = jobs.import_history(store, str(path))
        assert rows(
            imported_df,
            "drug_code",
            "pm_update_date",
            "detected_on",
            "run_seq",
            "owner",
        ) == [
            ("007", A, C, 0, ' a "b",\nc\\'),
            ("8", None, None, 0, None),
        ]
        assert rows(store.rejected_log_rows.read(), "owner") == [("nobody",)]


def test_import_rejects_unbalanced_quote_before_writing(store, tmp_path):
    csv_text = f'drug_code,pm_update_date,detected_on,remark\n1,{A},{C},"made-up slip\n2,{A},{C},\n'
    (tmp_path / "log.csv").write_text(csv_text)
    with pytest.raises(ValueError, match="broken quoting"):
        jobs.import_history(store, str(tmp_path / "log.csv"))
    assert not Path(store.path).exists()


def test_import_allows_different_column_order_per_file(store, tmp_path):
    log_dir = tmp_path / "old log+é"
    log_dir.mkdir()
    (log_dir / "a.csv").write_text(f"drug_code,pm_update_date,detected_on\n1,{A},{C}\n")
    (log_dir / "b.csv").write_text(
        f"detected_on,owner,pm_update_date,drug_code\n{C},x,{B},2\n"
    )
    imported_df = jobs.import_history(store, str(log_dir), "csv")
    assert rows(imported_df, "drug_code", "pm_update_date", "owner") == [
        ("1", A, None),
        ("2", B, "x"),
    ]


def test_round_trip_handles_typed_columns_and_special_column_names(
    spark, store, tmp_path
):
    schema = "drug_code double, pm_update_date date, detected_on timestamp_ntz, `Ref. no` int"
    spark.createDataFrame([(123.0, A, NOON, 5)] * 2, schema).write.parquet(
        str(tmp_path / "log")
    )
    jobs.import_history(store, str(tmp_path / "log"))
    jobs.compact_history(store)
    assert rows(jobs.export_history(store)) == [("123", A, NOON.date(), None, 5)]


def test_export_writes_plain_csv_without_run_seq(spark, store):
    jobs.seed_history(
        store,
        change_log(spark, change_log_row("007", A, "x", dpd_url="u", remark='"\\\n')),
    )
    jobs.backfill_history(
        store, observations(spark, observation("007", B, dpd_url="v"))
    )
    jobs.export_history(store)
    records = []
    for path in Path(store.history_export.commits()[0].folder).glob("*.csv"):
        with path.open(newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == [
            "drug_code",
            "pm_update_date",
            "detected_on",
            "dpd_url",
            "remark",
        ]
        records += data_rows
    assert sorted(records) == [
        ["007", str(A), "", "u", '"\\\n'],
        ["007", str(B), str(run_day(1)), "v", ""],
    ]


def test_clean_four_column_log_round_trips_unchanged(store, tmp_path):
    csv_text = f"drug_code,pm_update_date,detected_on,dpd_url\n007,{A},{C},u?a=1&b=2\n"
    (tmp_path / "log.csv").write_text(csv_text)
    jobs.import_history(store, str(tmp_path / "log.csv"))
    jobs.export_history(store)
    (path,) = Path(store.history_export.commits()[0].folder).glob("*.csv")
    assert path.read_text() == csv_text


def test_compaction_preserves_last_known_dates_and_is_idempotent(
    spark, store, tmp_path
):
    data = Dataset(spark, write_messy_tables(tmp_path, seed=2))
    jobs.seed_history(store, data.change_log)
    jobs.backfill_history(store, data.observations)

    def collect_last_known_dates():
        latest_df = history.last_known(store.imported_history.read())
        return rows(latest_df, "drug_code", "pm_update_date_old")

    dates_before = collect_last_known_dates()
    applied_before = rows(store.applied_history.read())
    count_before = jobs.read_history(store).count()
    compacted_rows = rows(jobs.compact_history(store))
    assert len(compacted_rows) < count_before
    assert (collect_last_known_dates(), rows(store.applied_history.read())) == (
        dates_before,
        applied_before,
    )
    assert rows(jobs.compact_history(store)) == compacted_rows


def test_repair_reassigns_change_to_run_of_late_observation(spark, store):
    late_row = observation("1", B, run=2, received_at=NOON + dt.timedelta(days=4))
    feed_df = observations(
        spark, observation("1", A, run=1), observation("1", B, run=3), late_row
    )
    jobs.backfill_history(store, feed_df.filter(~is_late()))
    corrections_df = jobs.repair_history(store, feed_df, feed_df.filter(is_late()))
    assert rows(corrections_df) == [
        (2, "1", "insert", None, B),
        (3, "1", "delete", B, None),
    ]


def test_repaired_history_matches_full_backfill(spark, store, tmp_path):
    data = Dataset(spark, write_messy_tables(tmp_path, seed=3))
    feed_df = data.observations
    reference_store = Store(spark, str(tmp_path / "whole"))
    for target_store, input_df in (
        (store, feed_df.filter(~is_late())),
        (reference_store, feed_df),
    ):
        jobs.seed_history(target_store, data.change_log)
        jobs.backfill_history(target_store, input_df)

    actions = rows(
        jobs.repair_history(store, feed_df, feed_df.filter(is_late())), "action"
    )
    assert set(actions) == {("insert",), ("update",), ("delete",)}
    repaired, expected = (
        rows(
            target_store.applied_history.read(),
            "run_seq",
            "drug_code",
            "pm_update_date",
        )
        for target_store in (store, reference_store)
    )
    assert repaired == expected
    assert jobs.repair_history(store, feed_df, feed_df.filter(is_late())).isEmpty()
