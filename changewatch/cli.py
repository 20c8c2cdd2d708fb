"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewatch import schemas
from changewatch.config import DEFAULT_RULES, Rules, Run
from changewatch.operators.runs import filter_by_runs
from changewatch.plans import alerting, current, history, ingest, monitor
from changewatch.queries.catalog import all_queries
from changewatch.session import build_session
from changewatch.sources.formats import infer_format, build_writer
from changewatch.sources.inputs import (
    read_responses,
    read_table,
    read_watchlist,
    stream_files,
)
from changewatch.sources.store import Store
from changewatch.streaming import fetches, keyed_changes, outbox, runs

# Maximum rows printed to the terminal. The full result is in the store or the output.
_PREVIEW_ROWS = 50


def _show_preview(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_PREVIEW_ROWS, truncate=80)


def _build_inputs(args: argparse.Namespace) -> monitor.MonitorInputs:
    return monitor.MonitorInputs(
        args.watchlist, args.responses, args.change_log, args.code_column
    )


def _finalize_run(result: monitor.RunResult, alert: bool) -> None:
    summaries = result.summaries.orderBy("run_seq").collect()
    for run in summaries:
        print(
            f"run {run.run_seq} of {run.run_date}: {run.checked} checked, {run.dated} dated,"
            f" {run.changed} changed, {run.errors} in error"
        )
    if any(run.errors for run in summaries):
        _show_preview("network errors:", result.errors.orderBy("run_seq", "drug_code"))
    if result.store.snapshot.exists():
        print(f"snapshot: {result.store.snapshot.address}")
    if alert:
        print(f"{alerting.alert_on_backlog(result.store).count()} alerts")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute one run: publish its snapshot, append to the history and print a summary."""
    run = Run(args.run_seq, args.run_date or dt.date.today())
    # A mistyped run number would publish a snapshot of failures that supersedes all real runs.
    if filter_by_runs(read_responses(spark, args.responses), [run]).isEmpty():
        raise ValueError(f"{args.responses} holds no response of run {run.run_seq}")
    result = monitor.run_monitor(
        spark, _build_inputs(args), args.store, run, args.rules, args.export
    )
    _finalize_run(result, args.alert)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process all captured runs that are not yet complete in the store."""
    result = monitor.catch_up(
        spark,
        _build_inputs(args),
        args.calendar,
        args.store,
        args.rules,
        export=args.export,
    )
    _finalize_run(result, args.alert)


def _alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write HTML alerts to the outbox for all changes not yet alerted on."""
    print(f"{alerting.alert_on_backlog(Store(spark, args.store)).count()} alerts")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load captured request attempts into the store's archive and quarantine."""
    responses = read_responses(spark, args.input, args.format)
    _show_preview(
        "loaded:",
        ingest.ingest_responses(Store(spark, args.store), responses, args.rules),
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an existing change log as the initial history."""
    imported = history.import_history(Store(spark, args.store), args.input, args.format)
    print(f"{imported.count()} rows imported")


def _export_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the full history as CSV and print its location."""
    store = Store(spark, args.store)
    history.export_history(store)
    print(store.history_export.address)


def _compact_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the history without redundant rows."""
    print(f"{history.compact_history(Store(spark, args.store)).count()} rows kept")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the history with changes from all observations since the imported log."""
    observations = read_table(spark, args.input, schemas.OBSERVATIONS, args.format)
    history.backfill_history(Store(spark, args.store), observations)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the history with all observations since the imported log."""
    observations = read_table(spark, args.input, schemas.OBSERVATIONS, args.format)
    _show_preview(
        "corrections:", history.repair_history(Store(spark, args.store), observations)
    )


def _merge_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert observations into the current-state table, which has one row per code."""
    observations = read_table(spark, args.input, schemas.OBSERVATIONS, args.format)
    skipped = current.merge_current_state(Store(spark, args.store), observations)
    if n_skipped := skipped.count():
        _show_preview(
            f"{n_skipped} checks skipped, as their run or a later one is merged:",
            skipped,
        )


def _import_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a run's externally published CSV files, replacing any earlier import."""
    store = Store(spark, args.store)
    lines = ingest.read_snapshot_lines(spark, args.input, args.run_seq)
    print(f"{ingest.import_snapshots(store, lines).count()} rows in the archive")
    if args.alert:
        print(f"{alerting.alert_from_lines(store, lines).count()} alerts")


def _list_outdated(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the store's superseded folders so that a retention policy can expire them."""
    for folder in Store(spark, args.store).outdated_folders():
        print(folder)


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates part of the store from new files in a folder."""
    store = Store(spark, args.store)
    rules = args.rules
    interval = args.interval

    def read_stream(schema: StructType) -> DataFrame:
        return stream_files(spark, args.input, schema, args.format or "parquet")

    if args.job == "observations":
        query = runs.start_observations_stream(
            store, read_stream(schemas.OBSERVATIONS), rules, interval
        )
    elif args.job == "changes":
        checks = read_stream(schemas.OBSERVATIONS)
        query = keyed_changes.start_changes_stream(store, checks, interval=interval)
    elif args.job == "outcomes":
        query = fetches.start_outcomes_stream(
            store, read_stream(schemas.RESPONSES), rules, interval
        )
    elif args.job == "health":
        query = fetches.start_health_stream(
            store, read_stream(schemas.RESPONSES), rules, interval
        )
    else:
        query = outbox.start_snapshots_stream(
            store, read_stream(schemas.SNAPSHOT_LINES), interval
        )
    query.awaitTermination()


def _stream_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full monitor as a streaming job over the captured pages in a folder."""
    runs.start_pages_stream(
        Store(spark, args.store),
        stream_files(spark, args.input, schemas.RESPONSES, args.format or "parquet"),
        lambda: read_watchlist(spark, args.watchlist, args.code_column),
        lambda: read_table(spark, args.calendar, schemas.RUN_CALENDAR),
        args.rules,
        args.interval,
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        build_writer(result, args.format or infer_format(args.output)).save(args.output)
    else:
        _show_preview(f"{args.name}:", result)


def _load_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "--store": {"required": True, "help": "the monitor's folder of state and outputs"},
    "--watchlist": {
        "required": True,
        "nargs": "+",
        "help": "the first that exists is read",
    },
    "--code-column": {
        "default": "drug_code",
        "help": "the watchlist's column of codes",
    },
    "--responses": {"required": True, "help": "captured request attempts"},
    "--change-log": {"help": "an older log to start from if the store has no history"},
    "--calendar": {"required": True, "help": "the table of runs and their dates"},
    "--run-seq": {"required": True, "type": int, "help": "the run's number"},
    "--run-date": {
        "type": dt.date.fromisoformat,
        "help": "as YYYY-MM-DD; today if left out",
    },
    "--alert": {"action": "store_true", "help": "also put the changes into the outbox"},
    "--export": {
        "action": "store_true",
        "help": "also publish the whole history as CSV",
    },
    "--rules": {
        "type": _load_rules,
        "default": DEFAULT_RULES,
        "help": "a JSON file of rules",
    },
    "--input": {"required": True, "help": "the file or folder to read"},
    "--format": {
        "choices": ["csv", "json", "parquet"],
        "help": "if the suffix does not say",
    },
    "--interval": {
        "help": "keep running, looking for files this often, such as '5 minutes'"
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--output": {"help": "a new folder for the result; without one it is shown"},
    "job": {"choices": ["observations", "changes", "outcomes", "health", "alerts"]},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_RUN_INPUTS = "--store --watchlist --code-column --responses --change-log --rules"

_COMMANDS = {
    "run": (_run, f"{_RUN_INPUTS} --run-seq --run-date --alert --export"),
    "catch-up": (_catch_up, f"{_RUN_INPUTS} --calendar --alert --export"),
    "alert": (_alert, "--store"),
    "ingest": (_ingest, "--store --input --format --rules"),
    "import-history": (_import_history, "--store --input --format"),
    "export-history": (_export_history, "--store"),
    "compact-history": (_compact_history, "--store"),
    "backfill": (_backfill, "--store --input --format"),
    "repair": (_repair, "--store --input --format"),
    "merge-state": (_merge_state, "--store --input --format"),
    "import-snapshot": (_import_snapshot, "--store --input --run-seq --alert"),
    "outdated": (_list_outdated, "--store"),
    "follow": (_stream_files, "job --store --input --format --interval --rules"),
    "follow-pages": (
        _stream_pages,
        "--store --input --format --interval --rules --watchlist --code-column --calendar",
    ),
    "query": (_run_query, "name --data --output --format"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="changewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(carry_out=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.carry_out(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
