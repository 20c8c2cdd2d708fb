import shutil
from pathlib import Path

import pytest

from changewatch import schemas
from changewatch.cli import main
from changewatch.plans.history import read_history
from changewatch.queries import changes, history, monitor
from changewatch.sources.inputs import read_change_log
from changewatch.streaming.keyed_changes import read_changes
from tests.builders import A, B, observation, observations, response, responses, rows
from tests.comparison import assert_matches_sql, get_sample_dir

HEADER = ",".join(schemas.SNAPSHOT.names)


@pytest.fixture
def command(spark, store, capsys):
    """Run a CLI command on the store and return stdout. Keyword arguments name sample tables."""

    def run_command(*args, **tables):
        for option, table in tables.items():
            args += (f"--{option}", f"{get_sample_dir('sf0.001')}/{table}.parquet")
        main([*args, "--store", store.path])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_history_import_to_alerts_and_export(store, command):
    assert "rows imported" in command("import-history", input="change_log")
    tables = {
        "watchlist": "watchlist",
        "responses": "responses",
        "calendar": "run_calendar",
    }
    assert "network errors:" in command("catch-up", **tables)
    assert_matches_sql(
        store.summaries.read(),
        monitor.MONITOR_RUN_REPORT_SQL,
        get_sample_dir("sf0.001"),
    )
    assert command("alert") == f"{store.applied_history.read().count()} alerts\n"
    assert store.digests.runs() == store.applied_history.runs()
    assert command("alert") == "0 alerts\n"
    assert command("outdated") == ""
    assert "rows kept" in command("compact-history")
    assert len(command("outdated").split()) == 2
    exported_df = read_change_log(store.spark, command("export-history").strip())
    assert exported_df.count() == read_history(store).count()
    assert "n_stored" in command("ingest", input="responses")


def test_maintenance_commands(store, command):
    data_dir = get_sample_dir("sf0.001")
    command("import-history", input="change_log")
    assert command("merge-state", input="observations") == ""
    for name in ("merge-state", "backfill", "repair"):
        assert ("checks skipped" in command(name, input="observations")) == (
            name == "merge-state"
        )
        with pytest.raises(SystemExit):
            command(name, input="responses")
    assert_matches_sql(
        store.applied_history.read(), changes.HISTORY_DELTA_SQL, data_dir
    )
    state = store.current_state.read().drop("last_run_seq")
    assert_matches_sql(state, changes.LAST_KNOWN_UPSERT_SQL, data_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Write observations to a new directory and return the matching `--input` arguments."""

    def write_observations(name, *records):
        observations(spark, *records).write.parquet(str(tmp_path / name))
        return "--input", str(tmp_path / name)

    return write_observations


def test_incremental_jobs_resume_after_applied_runs(store, command, feed):
    command(
        "backfill",
        *feed("first", observation("1", A, run=2), observation("2", A, run=2)),
    )
    args = feed(
        "later", observation("1", B, 1), observation("1", A, 3), observation("2", B, 3)
    )
    command("follow", "changes", *args)
    assert rows(read_changes(store), "drug_code", "pm_update_date") == [("2", B)]
    assert "1 checks skipped" in command("merge-state", *args)
    state = rows(store.current_state.read(), "drug_code", "pm_update_date", "n_changes")
    assert state == [("1", A, 0), ("2", B, 1)]


def test_repair_applies_late_observation_from_same_day(store, command, feed):
    command("backfill", *feed("part", observation("1", A)))
    command("repair", *feed("whole", observation("1", A), observation("2", B)))
    assert rows(store.applied_history.read(), "drug_code") == [("1",), ("2",)]


@pytest.fixture
def import_snapshot(command, tmp_path):
    def import_lines(*lines):
        path = tmp_path / "published.csv"
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        return command(
            "import-snapshot", "--input", str(path), "--run-seq", "5", "--alert"
        )

    return import_lines


def test_importing_corrected_snapshot_replaces_original(store, import_snapshot):
    stdout = import_snapshot(
        HEADER, f"007,u,{A},OK,{A},,1", "made-up damage", f"8,u,,OK,{A},,0"
    )
    assert stdout == "2 rows in the archive\n1 alerts\n"
    assert rows(store.digests.read(), "run_seq", "first_code") == [(5, "007")]

    import_snapshot(
        f"\N{BYTE ORDER MARK}{HEADER}\r", f"9,u,{A},OK,{A},,1", "other damage"
    )
    assert rows(store.snapshots.read(), "drug_code") == [("9",)]
    assert rows(store.digests.read(), "digest_no", "first_code") == [
        (1, "007"),
        (2, "9"),
    ]
    rejected = rows(store.rejected_lines.read(), "line_no", "line_text")
    assert rejected == [(3, "made-up damage"), (3, "other damage")]


def test_invalid_snapshot_file_leaves_alerts_unchanged(store, import_snapshot):
    flagged_line = f"007,u,{A},OK,{A},,1"
    import_snapshot(HEADER, flagged_line)
    reversed_header = ",".join(reversed(schemas.SNAPSHOT.names))
    for invalid_lines in (
        [],
        ["drug_code", "007"],
        [flagged_line],
        [reversed_header, flagged_line],
    ):
        with pytest.raises(SystemExit):
            import_snapshot(*invalid_lines)
    assert rows(store.digests.read(), "first_code") == [("007",)]
    assert rows(store.snapshots.read(), "drug_code") == [("007",)]


def test_run_with_custom_registry_rules(spark, store, command, tmp_path):
    (tmp_path / "list.csv").write_text("Code\n007\n")
    (tmp_path / "rules.json").write_text(
        '{"url_template": "u/{code}/", "date_rules": [{"anchors": ["Notice"], "label": "du"}]}'
    )
    responses_df = responses(spark, response("", f"Notice du {A}", dpd_url="u/007/"))
    responses_df.write.parquet(str(tmp_path / "pages"))
    stdout = command(
        *f"run --watchlist {tmp_path}/absent.csv {tmp_path}/list.csv --code-column Code".split(),
        *f"--responses {tmp_path}/pages --rules {tmp_path}/rules.json".split(),
        *"--run-seq 1 --run-date 2025-01-02 --alert".split(),
    )
    assert "run 1 of 2025-01-02: 1 checked, 1 dated, 1 changed, 0 in error" in stdout
    assert "network errors" not in stdout
    assert rows(store.digests.read(), "first_code") == [("007",)]


@pytest.mark.parametrize(
    ("run", "table", "message"),
    [
        ("7520", "responses", "no response of run 7520"),
        ("756", "observations", "lacks the"),
    ],
)
def test_invalid_run_is_rejected_before_any_write(
    store, command, capsys, run, table, message
):
    args = ("run", "--run-seq", run, "--run-date", "2025-10-27")
    with pytest.raises(SystemExit):
        command(*args, watchlist="watchlist", responses=table)
    assert message in capsys.readouterr().err
    assert not Path(store.path).exists()


@pytest.mark.parametrize("job", ["observations", "changes"])
def test_follow_streams_from_input_directory(store, command, tmp_path, job):
    data_dir = get_sample_dir("sf0.001")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copyfile(f"{data_dir}/observations.parquet", input_dir / "delivery.parquet")
    command("import-history", input="change_log")
    command("follow", job, "--input", str(input_dir))
    result_df = (
        read_changes(store) if job == "changes" else store.applied_history.read()
    )
    assert_matches_sql(result_df, changes.HISTORY_DELTA_SQL, data_dir)


def test_query_writes_output_only_to_new_directory(spark, tmp_path, capsys):
    data_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path / "out")
    args = ["query", "last_known", "--data", data_dir, "--output", output_dir]
    main(args)
    assert_matches_sql(spark.read.parquet(output_dir), history.LAST_KNOWN_SQL, data_dir)
    with pytest.raises(SystemExit):
        main(args)
    assert "PATH_ALREADY_EXISTS" in capsys.readouterr().err
