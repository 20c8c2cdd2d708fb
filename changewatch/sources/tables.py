"""Result tables with atomic commits, which stay consistent if a job fails mid-write.

Spark's ``overwrite`` deletes a directory before writing the new data, so a failure loses both
versions, and a job cannot overwrite its own input. Here each write goes to a new ``commit=N``
directory and becomes visible once its ``_SUCCESS`` marker exists, so readers never see a partial
write. Commits are never deleted: ``outdated_folders`` lists what a retention policy may expire.
Each table supports a single writer.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from changewatch import schemas
from changewatch.sources import files
from changewatch.sources.formats import build_reader, build_writer

_COMMIT_COLUMN = "commit"
_MANIFEST_FILE = "_commit.json"
_COMPACTED = "_folded"
_VERSIONS_DIR = "_versions"
_POINTER_FILE = "_current"


@dataclass(frozen=True)
class Commit:
    """A completed write. It supersedes all earlier commits numbered ``covers`` or higher."""

    number: int
    folder: str
    schema: StructType
    runs: frozenset[int]
    covers: int
    n_folds: int
    note: dict
    partitions: frozenset[str]


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to a table's directory but not yet committed."""

    folder: str
    rows: DataFrame


class _CommitLog:
    """A directory of numbered commits. Subclasses define how the commits combine into a table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
        fold_every: int | None = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self.fold_every = fold_every
        self._finished: dict[int, Commit] = {}

    def commits(self) -> list[Commit]:
        """Return the table's active commits, newest first."""
        active, superseded_from = [], math.inf
        for version, commit_dir in sorted(self._folders().items(), reverse=True):
            if version < superseded_from and (
                commit := self._commit(version, commit_dir)
            ):
                active.append(commit)
                superseded_from = commit.covers
        return active

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.commits())

    def version(self) -> int:
        """Return the latest commit number, which increases with each commit, or 0 if none exist."""
        return next((commit.number for commit in self.commits()), 0)

    def note(self) -> dict:
        """Return the latest commit's metadata, such as the input it was built from."""
        return next((commit.note for commit in self.commits()), {})

    def runs(self) -> set[int]:
        """Return the committed run numbers, including runs with no rows."""
        return {run for commit in self.commits() for run in commit.runs}

    def outdated_folders(self) -> list[str]:
        """List the directories of superseded and abandoned writes, which new readers never open."""
        active = {commit.number for commit in self.commits()}
        latest = max(active, default=0)
        commit_dirs = sorted(self._folders().items())
        return [
            path
            for version, path in commit_dirs
            if version < latest and version not in active
        ]

    def _folders(self, parent: str | None = None) -> dict[int, str]:
        parent, commit_dirs = parent or self.path, {}
        for name in files.list_directory(self.spark, parent):
            prefix, _, version = name.partition("=")
            if prefix == _COMMIT_COLUMN:
                commit_dirs[int(version)] = f"{parent}/{name}"
            elif name == _COMPACTED:
                commit_dirs |= self._folders(f"{parent}/{name}")
        return commit_dirs

    def _commit(self, version: int, commit_dir: str) -> Commit | None:
        """Load a commit, or return None if incomplete. Commits are immutable and so are cached."""
        if version not in self._finished and files.exists(
            self.spark, f"{commit_dir}/_SUCCESS"
        ):
            manifest = json.loads(
                files.read_text(self.spark, f"{commit_dir}/{_MANIFEST_FILE}")
            )
            self._finished[version] = Commit(
                version,
                commit_dir,
                StructType.fromJson(manifest["schema"]),
                frozenset(manifest["runs"]),
                0 if manifest.get("replaces_all") else manifest.get("covers", version),
                manifest.get("n_folds", 0),
                manifest.get("note") or {},
                frozenset(
                    files.list_directory(self.spark, commit_dir)
                    if self.partition_by
                    else ()
                ),
            )
        return self._finished.get(version)

    def _write(
        self,
        df: DataFrame,
        runs: Iterable[int],
        if_any: bool = False,
        **manifest: object,
    ) -> None:
        """Write a commit. With ``if_any``, an empty write is rolled back instead of committed."""
        parent = f"{self.path}/{_COMPACTED}" if manifest.get("n_folds") else self.path
        commit_dir = self._next_folder(parent)
        self._describe(commit_dir, df, runs, **manifest)
        self._save(commit_dir, df, "append")
        if if_any and not self._has_rows(commit_dir):
            fs, hadoop_path = files.get_fs_and_path(self.spark, commit_dir)
            fs.delete(hadoop_path, True)
        else:
            files.create_text_file(self.spark, f"{commit_dir}/_SUCCESS", "")

    def _next_folder(self, parent: str) -> str:
        return f"{parent}/{_COMMIT_COLUMN}={max(self._folders(), default=0) + 1:08d}"

    def _describe(
        self, commit_dir: str, df: DataFrame, runs: Iterable[int], **manifest: object
    ) -> None:
        manifest |= {"runs": sorted(runs), "schema": df.schema.jsonValue()}
        files.create_text_file(
            self.spark, f"{commit_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )

    def _save(self, commit_dir: str, df: DataFrame, mode: str) -> None:
        writer = build_writer(df, self.file_format).mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
            commit_dir
        )

    def _has_rows(self, commit_dir: str) -> bool:
        names = files.list_directory(self.spark, commit_dir)
        if self.partition_by:
            return any("=" in name for name in names)
        # Only the first task of a write can emit an empty file, so multiple part files imply data.
        if sum(name.startswith("part-") for name in names) > 1:
            return True
        return (
            not build_reader(self.spark, self.file_format)
            .schema(self.schema)
            .load(commit_dir)
            .isEmpty()
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, tagging each row with its commit number."""
        data_schema = commits[0].schema if commits else self.schema
        schema = StructType(
            [*data_schema, *schemas.columns(**{_COMMIT_COLUMN: schemas.INT})]
        )
        reader = build_reader(self.spark, self.file_format).schema(schema)
        if not commits:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return reader.load([]).limit(0)
        paths_by_parent: dict[str, list[str]] = {}
        for commit in commits:
            paths_by_parent.setdefault(posixpath.dirname(commit.folder), []).append(
                commit.folder
            )
        scans = [
            reader.load(paths, basePath=parent)
            for parent, paths in paths_by_parent.items()
        ]
        return reduce(DataFrame.unionByName, scans).to(schema.toNullable())


class Table(_CommitLog):
    """A table that supports full overwrites and appends, with tiered compaction.

    Every ``fold_every`` commits at the same level are compacted into one at the next level, so the
    number of commits to read grows logarithmically. Compacted commits are stored in a hidden
    directory, so a consumer tailing the ``commit=N`` directories sees each row once.
    """

    def read(self, partitions: Sequence[int | dt.date] | None = None) -> DataFrame:
        """Read the table, optionally filtering to ``partitions`` and pruning unrelated commits."""
        if partitions is None:
            return self._scan(self.commits()).drop(_COMMIT_COLUMN)
        partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
        df = self._scan(
            [commit for commit in self.commits() if commit.partitions & partition_dirs]
        )
        return df.filter(col(self.partition_by).isin(list(partitions))).drop(
            _COMMIT_COLUMN
        )

    def read_since(self, first_run: int) -> DataFrame:
        """Read rows from ``first_run`` onward, scanning only commits tagged with those runs."""
        commits = [c for c in self.commits() if any(run >= first_run for run in c.runs)]
        return (
            self._scan(commits).filter(col("run_seq") >= first_run).drop(_COMMIT_COLUMN)
        )

    def replace(
        self, df: DataFrame, runs: Iterable[int] = (), note: dict | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._write(df, runs, note=note, replaces_all=True)

    def add(
        self, df: DataFrame, runs: Iterable[int] = (), note: dict | None = None
    ) -> None:
        """Append ``df`` unless it is empty. ``note`` defaults to the previous commit's metadata."""
        self._write(df.to(self.schema), runs, if_any=True, note=note or self.note())
        self._fold()

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[StagedWrite]:
        """Stage ``df`` in the next commit directory so it can be inspected before committing.

        The directory is deleted when the context exits unless :meth:`add_draft` has committed it.
        """
        staging_dir = self._next_folder(self.path)
        self._save(staging_dir, df.to(self.schema), "errorifexists")
        try:
            reader = build_reader(self.spark, self.file_format).schema(self.schema)
            yield StagedWrite(staging_dir, reader.load(staging_dir))
        finally:
            if not files.exists(self.spark, f"{staging_dir}/_SUCCESS"):
                fs, hadoop_path = files.get_fs_and_path(self.spark, staging_dir)
                fs.delete(hadoop_path, True)

    def add_draft(self, staged: StagedWrite, runs: Iterable[int]) -> None:
        """Commit a staged append in place. There must have been no other write since staging."""
        self._describe(staged.folder, staged.rows, runs, note=self.note())
        files.create_text_file(self.spark, f"{staged.folder}/_SUCCESS", "")
        self._fold()

    def add_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[int | dt.date] | None = None,
    ) -> None:
        """Append rows whose key is not in the table yet. Input keys must be unique and non-null.

        If ``partitions`` is given, only those partitions are checked for existing keys.
        """
        self.add(df.join(self.read(partitions).select(*keys), list(keys), "left_anti"))

    def _fold(self) -> None:
        while commits := self._ready_to_fold():
            self._write(
                self._scan(commits).drop(_COMMIT_COLUMN),
                {run for commit in commits for run in commit.runs},
                note=commits[0].note,
                covers=commits[-1].covers,
                n_folds=commits[0].n_folds + 1,
            )

    def _ready_to_fold(self) -> list[Commit]:
        candidates = self.commits()[: self.fold_every]
        is_same_level = len({commit.n_folds for commit in candidates}) == 1
        return (
            candidates if is_same_level and len(candidates) == self.fold_every else []
        )


class PublishedTable(Table):
    """A table published to external consumers at a stable path, its ``address``.

    The ``_current`` pointer file there lists the latest version's data files in order, one relative
    path per line. It is replaced atomically once those files are complete.
    """

    def __init__(
        self, spark: SparkSession, address: str, schema: StructType, file_format: str
    ):
        super().__init__(spark, f"{address}/{_VERSIONS_DIR}", schema, file_format)
        self.address = address

    def replace(
        self, df: DataFrame, runs: Iterable[int] = (), note: dict | None = None
    ) -> None:
        """Write and publish a new version."""
        super().replace(df, runs, note)
        self.point_to_newest()

    def point_to_newest(self) -> None:
        """Update the pointer to the latest version. This also completes an interrupted publish."""
        commit_dir = self.commits()[0].folder
        relative_dir = commit_dir.removeprefix(f"{self.address}/")
        names = files.list_directory(self.spark, commit_dir)
        lines = [
            f"{relative_dir}/{name}\n"
            for name in sorted(names)
            if name.startswith("part-")
        ]
        files.write_text_atomically(
            self.spark, f"{self.address}/{_POINTER_FILE}", "".join(lines)
        )

    def outdated_folders(self) -> list[str]:
        """List outdated directories, excluding the currently published version."""
        published_dirs = set(
            map(posixpath.dirname, resolve_published_paths(self.spark, self.address))
        )
        return [
            path for path in super().outdated_folders() if path not in published_dirs
        ]


def resolve_published_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current files if ``path`` is a :class:`PublishedTable`, otherwise ``[path]``."""
    pointer_path = f"{path}/{_POINTER_FILE}"
    if not (files.is_directory(spark, path) and files.exists(spark, pointer_path)):
        return [path]
    return [
        f"{path}/{name}" for name in files.read_text(spark, pointer_path).splitlines()
    ]


class RunTable(_CommitLog):
    """A table where rewriting a run overwrites that run's rows, even if the new write is empty."""

    def commits(self) -> list[Commit]:
        """Return the commits that are the latest for at least one run, newest first."""
        active, seen_runs = [], set()
        for commit in super().commits():
            if commit.runs - seen_runs:
                active.append(commit)
                seen_runs |= commit.runs
        return active

    def last_writes(self) -> dict[int, Commit]:
        """Map each run to its latest commit."""
        return {
            run: commit for commit in reversed(self.commits()) for run in commit.runs
        }

    def read(self, runs: Sequence[int] | None = None) -> DataFrame:
        """Read each run from its latest commit, optionally pruning the scan to ``runs``."""
        commits = [
            c for c in self.commits() if runs is None or not c.runs.isdisjoint(runs)
        ]
        df, seen_runs = self._scan(commits), set()
        for commit in commits:
            if rewritten := sorted(commit.runs & seen_runs):
                is_outdated = (col(_COMMIT_COLUMN) == commit.number) & col(
                    "run_seq"
                ).isin(rewritten)
                df = df.filter(~is_outdated)
            seen_runs |= commit.runs
        return (df if runs is None else df.filter(col("run_seq").isin(runs))).drop(
            _COMMIT_COLUMN
        )

    def settled(self, runs: Iterable[int]) -> list[int]:
        """Return runs in order until one is missing or was committed before its predecessor."""
        commits_by_run = self.last_writes()
        up_to_date_runs = []
        latest_version = 0
        for run in sorted(runs):
            if run not in commits_by_run or commits_by_run[run].number < latest_version:
                break
            up_to_date_runs.append(run)
            latest_version = commits_by_run[run].number
        return up_to_date_runs

    def input_sizes(self) -> dict[int, int]:
        """Return the input row count for each run whose latest commit recorded one."""
        notes = {run: commit.note for run, commit in self.last_writes().items()}
        return {run: note[str(run)] for run, note in notes.items() if str(run) in note}

    def write_runs(
        self,
        df: DataFrame,
        runs: Iterable[int],
        input_row_counts: dict[int, int] | None = None,
    ) -> None:
        """Write the rows of the given runs in a single atomic commit."""
        if runs := sorted(runs):
            filtered_df = df.filter(col("run_seq").isin(runs)).select(
                *self.schema.names
            )
            self._write(filtered_df, runs, note=input_row_counts)


class KeyedTable(_CommitLog):
    """A merge-on-read table with one row per key, suited to frequent, small upserts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        fold_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, fold_every=fold_every)
        self.key = key

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in ``keys_df``."""
        commits = self.commits()
        df = self._scan(commits)
        if keys_df is not None:
            df = df.join(keys_df.select(self.key).distinct(), self.key, "left_semi")
        if len(commits) > 1:
            values = struct(*[name for name in self.schema.names if name != self.key])
            latest_df = df.groupBy(self.key).agg(
                max_by(values, _COMMIT_COLUMN).alias("newest")
            )
            df = latest_df.select(self.key, "newest.*")
        return df.select(*self.schema.names)

    def replace(
        self, df: DataFrame, runs: Iterable[int] = (), note: dict | None = None
    ) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._write(df.select(*self.schema.names), runs, note=note, replaces_all=True)

    def upsert(
        self, df: DataFrame, runs: Iterable[int] = (), note: dict | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Empty input without ``note`` is a no-op.

        Only the incoming rows are written. The table is compacted when it reaches ``fold_every``
        commits, which bounds read amplification.
        """
        df = df.select(*self.schema.names)
        self._write(df, runs, if_any=not note, note=note or self.note())
        if len(self.commits()) >= self.fold_every:
            self.replace(self.read(), self.runs(), self.note())
