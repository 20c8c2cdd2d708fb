from changewatch.operators import snapshots
from changewatch.plans.ingest import import_snapshots
from changewatch.sources.hand_kept import read_lines
from changewatch.sources.inputs import Dataset
from tests.builders import A, B, line, make_lines_df, snapshot_line, rows
from tests.comparison import get_sample_dir


def test_malformed_lines_get_expected_rejection_reasons(spark):
    # Synthetic lines, most deliberately malformed, mapped to their expected rejection reasons.
    cases = {
        f"1,u,{A},OK,{B},,1\r": None,
        f'" 1,""x"" ","","","","{B}","","0"': None,
        "": "blank_line",
        f'"1,u,{A},OK,{B},,1': "broken_quoting",
        f'1"x,u,{A},OK,{B},,1': "broken_quoting",
        f'1,u,{A},OK,{B},,1,"': "broken_quoting",
        f"1,u,{A},OK,{B},,1,": "wrong_field_count",
        "<<<<<<< HEAD": "wrong_field_count",
        f" ,u,{A},OK,{B},,1": "no_code",
        f"1,u,{A},OK,{B},,1.0": "bad_has_changed",
        f"1,u,{A},OK,{B},,1\r\r": "bad_has_changed",
        f"1,u,{A},OK,,,1": "bad_checked_on",
        f"1,u,2024-02-30,OK,{B},,1": "bad_pm_update_date",
        f"1,u,{A},OK,{B}, ,1": "bad_pm_update_date_old",
    }
    lines_df = make_lines_df(spark, *map(line, cases), line("header", line_no=1))
    reasons = rows(snapshots.parse_lines(lines_df), "line_id", "reason")
    assert [reason for _, reason in reasons] == list(cases.values())
    assert rows(snapshots.get_valid_lines(lines_df)) == [
        (1, 1, "1", "u", A, "OK", B, None, 1),
        (2, 1, '1,"x"', None, None, None, B, None, 0),
    ]


def test_lines_are_numbered_across_splits_and_files(
    spark, as_if_large, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    expected = [
        (line_no, f"{name}{line_no}\r") for name in "ab" for line_no in range(1, 201)
    ]
    for name in "ab":
        text = "".join(
            f"{line_text}\n" for _, line_text in expected if line_text.startswith(name)
        )
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    numbered_df = snapshots.assign_line_ids(read_lines(spark, str(tmp_path)), run_seq=3)
    assert [
        row[1:] for row in rows(numbered_df, "line_id", "line_no", "line_text")
    ] == expected


def test_parses_long_quoted_field_without_truncation(spark):
    escaped_field = 'a""' * 200_000
    lines_df = make_lines_df(spark, line(f'1,"{escaped_field}",,OK,{B},,1'))
    assert rows(snapshots.get_flagged_lines(lines_df), "dpd_url") == [('a"' * 200_000,)]


def test_each_non_header_line_is_imported_or_rejected_exactly_once(spark, store):
    lines_df = Dataset(spark, get_sample_dir("sf0.01")).snapshot_lines
    for _ in range(2):
        imported_ids = rows(import_snapshots(store, lines_df), "line_id")
    rejected_df = store.rejected_lines.read()
    assert {"file_name", "line_no", "reason"} <= set(rejected_df.columns)
    assert sorted(imported_ids + rows(rejected_df, "line_id")) == rows(
        lines_df.filter("line_no > 1"), "line_id"
    )


def test_diff_reports_code_missing_from_one_run_as_removed_then_added(spark):
    lines_df = make_lines_df(
        spark,
        *[
            snapshot_line("stays", date, run=run)
            for run, date in ((1, A), (4, None), (6, B), (7, A))
        ],
        *[snapshot_line("skips", A, run=run) for run in (1, 6, 7)],
        line("a run of nothing but damage", run=5),
    )
    assert rows(snapshots.diff_snapshots(snapshots.get_valid_lines(lines_df))) == [
        (4, 1, "skips", "removed", A, None),
        (4, 1, "stays", "date_lost", A, None),
        (6, 4, "skips", "added", None, A),
        (6, 4, "stays", "date_found", None, B),
        (7, 6, "stays", "date_changed", B, A),
    ]
