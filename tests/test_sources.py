import csv
import datetime as dt
import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper

from changewatch import schemas
from changewatch.sources import files, inputs, scratch
from changewatch.sources.formats import build_writer
from changewatch.sources.hand_kept import read_lines
from changewatch.sources.tables import KeyedTable, RunTable, Table
from tests.builders import NOON, response, responses, rows

PAIRS_SCHEMA = schemas.columns(run_seq=schemas.LONG, code=schemas.TEXT)


def make_pairs_df(spark, *values):
    return spark.createDataFrame(values, PAIRS_SCHEMA)


def inject_write_failure(df):
    """Append rows that raise on evaluation, so writing the DataFrame fails partway through."""
    return df.union(
        df.withColumn("code", raise_error("made-up failure").cast("string"))
    )


def test_reads_first_existing_watchlist(spark, tmp_path):
    (tmp_path / "b.csv").write_text("note,Drug_code\nx,007\n")
    (tmp_path / "c.csv").write_text("Drug_code\n8\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv", "c.csv")]
    assert rows(inputs.read_watchlist(spark, paths, "Drug_code")) == [("007",)]
    with pytest.raises(FileNotFoundError):
        inputs.read_watchlist(spark, paths[:1])
    with pytest.raises(ValueError, match="drug_code"):
        inputs.read_watchlist(spark, paths, "drug_code")


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_casts_numeric_codes_to_strings(spark, tmp_path, file_format):
    path = str(tmp_path / f"watchlist.{file_format}")
    df = spark.createDataFrame([(100005114.0,), (None,)], "`no. of drug` double")
    build_writer(df, file_format).save(path)
    assert rows(inputs.read_watchlist(spark, path, "no. of drug")) == [
        (None,),
        ("100005114",),
    ]


def test_reads_responses_from_json_lines(spark, tmp_path):
    record = response(
        "1", 'é "\n', response_id=1, fetched_at=NOON.replace(microsecond=123456)
    )
    path = tmp_path / "responses.jsonl"
    path.write_text(json.dumps(record, default=dt.datetime.isoformat))
    assert rows(inputs.read_responses(spark, str(path))) == rows(
        responses(spark, record)
    )


def test_rejects_change_log_missing_date_column(spark, tmp_path):
    (tmp_path / "log.csv").write_text("drug_code,pm_update_date\n1,2020-01-02\n")
    with pytest.raises(ValueError, match="detected_on"):
        inputs.read_change_log(spark, str(tmp_path / "log.csv"))


@pytest.mark.parametrize(
    ("remarks", "complaint"),
    [
        ({0: '"unclosed'}, "broken quoting.*unclosed"),
        ({3: '"unclosed', 700: '"again'}, "broken quoting"),
        ({3: '5" tall', 9: '7" wide'}, "broken quoting.*tall"),
        ({5: "old\rline end"}, "broken quoting"),
        ({999: "one, two"}, "more fields than its header.*one, two"),
        ({4: '"two\nlines",surplus'}, "more fields than its header"),
    ],
)
def test_rejects_hand_edited_csv_with_malformed_row(
    spark, tmp_path, remarks, complaint
):
    # The remarks simulate data entry errors.
    lines = [f"{code},{remarks.get(code, 'fine')}\n" for code in range(1000)]
    (tmp_path / "list.csv").write_text(
        "".join(["drug_code,remark\n", *lines]), newline=""
    )
    with pytest.raises(ValueError, match=complaint):
        inputs.read_watchlist(spark, str(tmp_path / "list.csv"))


@pytest.mark.parametrize("characters", ['a é",', 'a é",\n\r\\'])
def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path, configure, characters):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    rng = random.Random(0)
    path = tmp_path / "list.csv"
    records = [
        (
            str(code),
            *["".join(rng.choices(characters, k=size)) or None for size in sizes],
        )
        for code, sizes in enumerate(rng.choices([(0, 3), (9, 0), (2, 200)], k=500))
    ]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([(), ("drug_code", "", "remark"), *records])
    assert read_lines(spark, str(path)).select("split_start").distinct().count() > 5
    df = inputs.read_first_existing(spark, str(path))
    assert (df.columns, rows(df)) == (["drug_code", "_c1", "remark"], sorted(records))


def test_rejects_snapshot_with_swapped_columns(spark, tmp_path):
    header = ["dpd_url", "drug_code", *schemas.SNAPSHOT.names[2:]]
    (tmp_path / "snapshot.csv").write_text(
        ",".join(header) + "\nu,1,,OK,2020-01-02,,0\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        inputs.read_snapshot(spark, str(tmp_path / "snapshot.csv")).collect()


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_file_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format):
    rng = random.Random(0)
    characters = "a0 \"',\\\n\r\t#\0é\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"

    def random_text():
        return "".join(rng.choices(characters, k=rng.randrange(5))) or None

    dates = [dt.date(1, 1, 1), dt.date(1582, 10, 10), dt.date(9999, 12, 31)]
    records = [(random_text(), rng.choice(dates), random_text()) for _ in range(5000)]
    input_df = spark.createDataFrame(records, "first string, day date, last string")
    table = Table(spark, str(tmp_path), input_df.schema, file_format)
    table.replace(input_df)
    assert rows(table.read()) == rows(input_df)


def test_table_replace_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new" / "table"), PAIRS_SCHEMA)
    assert (table.exists(), rows(table.read()), table.read().schema) == (
        False,
        [],
        PAIRS_SCHEMA,
    )
    table.replace(make_pairs_df(spark, (1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_write_failure(make_pairs_df(spark, (2, "b"))))
    assert rows(table.read()) == [(1, "a")]

    table.replace(table.read().withColumn("code", upper("code")))
    assert rows(table.read()) == [(1, "A")]
    assert [folder[-1] for folder in table.outdated_folders()] == ["1", "2"]


@pytest.mark.parametrize("partition_by", [None, "run_seq"])
def test_only_new_keys_are_added(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, partition_by=partition_by)
    for batch in ([], [(1, "a")], [(1, "a"), (2, "b")], [(2, "b")]):
        runs = [run for run, _ in batch] if partition_by else None
        table.add_new(make_pairs_df(spark, *batch), ["code"], runs)
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    if partition_by:
        assert [path.split("/")[-2] for path in table.read([2]).inputFiles()] == [
            "run_seq=2"
        ]


@pytest.mark.parametrize("partition_by", [None, "run_seq"])
def test_appends_are_compacted_and_empty_append_is_noop(spark, tmp_path, partition_by):
    table = Table(
        spark, str(tmp_path), PAIRS_SCHEMA, partition_by=partition_by, fold_every=2
    )
    records = [(i % 2, str(i)) for i in range(5)]
    for count, record in enumerate(records, start=1):
        table.add(make_pairs_df(spark, record), [count], {"count": count})
        assert len(table.commits()) == count.bit_count()
    commit_dirs = sorted(tmp_path.rglob("commit=*"))
    table.add(make_pairs_df(spark))
    assert sorted(tmp_path.rglob("commit=*")) == commit_dirs
    assert (table.runs(), table.note()) == ({1, 2, 3, 4, 5}, {"count": 5})
    assert rows(table.read()) == sorted(records)
    assert rows(spark.read.parquet(str(tmp_path)), "run_seq", "code") == sorted(records)


def test_draft_is_visible_after_commit_and_deleted_otherwise(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, fold_every=2)
    table.add(make_pairs_df(spark, (1, "a")), [1], {"count": 1})
    with pytest.raises(OSError), table.draft(make_pairs_df(spark, (2, "b"))) as draft:
        assert (rows(draft.rows), rows(table.read())) == ([(2, "b")], [(1, "a")])
        raise OSError("made-up failure")
    assert not files.exists(spark, draft.folder)

    with table.draft(make_pairs_df(spark, (3, "c"))) as draft:
        table.add_draft(draft, [3])
    assert rows(table.read()) == [(1, "a"), (3, "c")]
    assert (table.runs(), table.note(), len(table.commits())) == (
        {1, 3},
        {"count": 1},
        1,
    )


def test_temporary_materialization_deletes_only_its_own_directory(spark):
    materialized_df = scratch.materialize(make_pairs_df(spark, (1, "a")), "test")
    with scratch.temporarily(materialized_df, "test") as temp_df:
        path, *_ = temp_df.inputFiles()
        assert rows(temp_df) == [(1, "a")]
    assert not files.exists(spark, path)
    assert rows(materialized_df) == [(1, "a")]


@pytest.mark.parametrize("partition_by", [None, "run_seq"])
def test_write_runs_overwrites_existing_run_even_with_empty_input(
    spark, tmp_path, partition_by
):
    table = RunTable(spark, str(tmp_path), PAIRS_SCHEMA, partition_by=partition_by)
    table.write_runs(make_pairs_df(spark, (1, "a"), (3, "b"), (5, "c")), [1, 3, 5])
    table.write_runs(make_pairs_df(spark, (2, "d"), (3, "e")), [2, 3])
    table.write_runs(make_pairs_df(spark), [5])
    with pytest.raises(Exception, match="made-up failure"):
        table.write_runs(inject_write_failure(make_pairs_df(spark, (1, "f"))), [1, 6])
    assert rows(table.read()) == [(1, "a"), (2, "d"), (3, "e")]
    assert table.runs() == {1, 2, 3, 5}
    assert table.outdated_folders() == []


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, key="code", fold_every=3)
    expected = {}
    for run, code in [(1, "a"), (2, "b"), (None, "a"), (0, "b"), (5, "c")]:
        table.upsert(make_pairs_df(spark, (run, code)))
        expected[code] = run
        assert rows(table.read(), "code", "run_seq") == sorted(expected.items())
        assert len(table.commits()) < 3


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
@pytest.mark.parametrize("kept", [[], [0], [3]])
def test_write_commits_if_any_partition_has_rows(spark, tmp_path, file_format, kept):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, file_format)
    input_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS run_seq", "string(id) AS code"
    )
    table.add(input_df.filter(col("run_seq").isin(-1, *kept)))
    assert table.exists() == bool(kept)
    assert rows(table.read()) == [(run, str(run)) for run in kept]


def test_upsert_does_not_reread_written_files(spark, tmp_path, rows_read):
    input_df = spark.range(400, numPartitions=4).selectExpr(
        "id AS run_seq", "string(id) AS code"
    )
    input_df.write.parquet(path := str(tmp_path / "input"))
    table = KeyedTable(spark, str(tmp_path / "table"), PAIRS_SCHEMA, key="code")
    assert (
        rows_read(lambda: table.upsert(spark.read.parquet(path).repartition(4))) == 400
    )
    assert table.read().count() == 400


def test_scratch_path_uses_configured_checkpoint_dir():
    def make_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    path = scratch.new_scratch_path(make_session("yarn", "hdfs:///shared/"), "x")
    assert path.startswith("hdfs:///shared/changewatch/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session("yarn", None), "x")
