"""Directory layout for a monitor's state and output tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from changewatch import schemas
from changewatch.sources.scratch import new_scratch_path
from changewatch.sources.tables import KeyedTable, PublishedTable, RunTable, Table


class Store:
    """The tables of one monitor. Each table reads as empty until its first write.

    The snapshot is written as CSV for external consumers unless ``snapshot_format`` overrides it.
    CSV does not distinguish empty strings from nulls.
    """

    def __init__(
        self, spark: SparkSession, path: str, snapshot_format: str = "csv"
    ) -> None:
        self.spark = spark
        self.path = path

        def make_table(table_cls, name, schema, **options):
            return table_cls(spark, f"{path}/{name}", schema, **options)

        by_run = {"partition_by": "run_seq"}
        by_code = {"key": "drug_code"}
        csv = {"file_format": "csv"}

        # Run outputs. Rows imported from a legacy log are stored separately from rows written
        # by runs, so a rerun can never modify them.
        self.imported_history = make_table(Table, "history/imported", schemas.HISTORY)
        self.applied_history = make_table(RunTable, "history/applied", schemas.HISTORY)
        self.trial_history = make_table(Table, "history/trials", schemas.TRIAL_HISTORY)
        self.summaries = make_table(
            RunTable, "reports/summaries", schemas.RUN_SUMMARIES
        )
        self.errors = make_table(
            RunTable, "reports/errors", schemas.ERRORS, **csv, **by_run
        )

        # Outputs for external consumers.
        self.snapshot = make_table(
            PublishedTable, "snapshot", schemas.SNAPSHOT, file_format=snapshot_format
        )
        self.history_export = make_table(
            PublishedTable, "history/export", schemas.HISTORY, **csv
        )
        self.document_links = make_table(
            RunTable, "links", schemas.DOCUMENT_LINKS, **csv
        )
        self.digests = make_table(
            Table, "outbox/digests", schemas.DIGESTS, file_format="json", **by_run
        )
        self.alerts = make_table(
            Table, "outbox/alerts", schemas.ANNOUNCEMENTS, **by_run
        )
        self.change_feed = make_table(Table, "outbox/change_feed", schemas.HISTORY)

        # Archives of validated inputs, and quarantine tables for rejected rows. Compaction is
        # disabled for responses because the pages are too large to be worth rewriting.
        self.responses = make_table(
            Table, "archive/responses", schemas.RESPONSES, fold_every=None, **by_run
        )
        self.snapshots = make_table(
            RunTable, "archive/snapshots", schemas.SNAPSHOT_ARCHIVE, **by_run
        )
        self.rejected_responses = make_table(
            Table, "quarantine/responses", schemas.REJECTED_RESPONSES, **by_run
        )
        self.rejected_lines = make_table(
            Table, "quarantine/lines", schemas.REJECTED_LINES, **by_run
        )
        self.rejected_log_rows = make_table(
            Table, "quarantine/change_log", schemas.CHANGE_LOG
        )
        self.late_checks = make_table(Table, "quarantine/checks", schemas.CHECKS)
        self.late_outcomes = make_table(Table, "quarantine/outcomes", schemas.OUTCOMES)

        # State for incremental jobs.
        self.received_checks = make_table(Table, "received/checks", schemas.CHECKS)
        self.received_outcomes = make_table(
            Table, "received/outcomes", schemas.OUTCOMES
        )
        self.current_state = make_table(
            KeyedTable, "current/codes", schemas.CURRENT_STATE, **by_code
        )
        self.followed_state = make_table(
            KeyedTable, "current/feed", schemas.CURRENT_STATE, **by_code
        )
        self.page_outcomes = make_table(
            KeyedTable, "current/pages", schemas.PAGE_OUTCOMES, key="dpd_url"
        )
        self.counted_requests = make_table(
            Table,
            "health/requests",
            schemas.COUNTED_REQUESTS,
            partition_by="fetched_on",
        )
        self.fetch_health = make_table(
            KeyedTable, "health/windows", schemas.FETCH_HEALTH, key="window_start"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, snapshot_format: str = "csv") -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"), snapshot_format)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this store."""
        return f"{self.path}/checkpoints/{job_name}"

    def outdated_folders(self) -> list[str]:
        """List the directories across all tables that a retention policy may expire."""
        tables = [
            t
            for t in vars(self).values()
            if isinstance(t, Table | RunTable | KeyedTable)
        ]
        return [directory for table in tables for directory in table.outdated_folders()]
