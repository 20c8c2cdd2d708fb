"""Schemas for all input and output tables. Drug codes are always strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT, LONG = IntegerType(), LongType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Inputs

WATCHLIST = columns(drug_code=TEXT, team_id=LONG, added_on=DATE, remark=TEXT)

RESPONSES = columns(
    response_id=LONG,
    run_seq=LONG,
    dpd_url=TEXT,
    attempt=INT,
    http_status=INT,
    error_kind=TEXT,
    body=TEXT,
    fetched_at=TIME,
    elapsed_ms=INT,
    received_at=TIME,
)

OBSERVATIONS = columns(
    drug_code=TEXT,
    dpd_url=TEXT,
    pm_update_date=DATE,
    fetch_status=TEXT,
    checked_on=DATE,
    run_seq=LONG,
    received_at=TIME,
)

CHANGE_LOG = columns(
    drug_code=TEXT,
    pm_update_date=TEXT,
    detected_on=TEXT,
    dpd_url=TEXT,
    run_seq=LONG,
    remark=TEXT,
)

SNAPSHOT_LINES = columns(
    line_id=LONG, run_seq=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
)

PAGE_REVIEWS = columns(response_id=LONG, is_genuine=INT, reviewed_at=TIME)

REVIEW_CORRECTIONS = columns(response_id=LONG, corrected_date=DATE, corrected_at=TIME)

RUN_CALENDAR = columns(run_seq=LONG, run_date=DATE, started_at=TIME, launched_by=TEXT)

EXTRACTION_RULES = columns(
    rule_id=LONG,
    rule_set=TEXT,
    priority=INT,
    first_anchor=TEXT,
    second_anchor=TEXT,
    date_label=TEXT,
)

# Outputs

SNAPSHOT = columns(
    drug_code=TEXT,
    dpd_url=TEXT,
    pm_update_date=DATE,
    fetch_status=TEXT,
    checked_on=DATE,
    pm_update_date_old=DATE,
    has_changed=INT,
)

HISTORY = columns(
    drug_code=TEXT, pm_update_date=DATE, detected_on=DATE, dpd_url=TEXT, run_seq=LONG
)

TRIAL_HISTORY = StructType([*columns(rule_set=TEXT), *HISTORY])

DOCUMENT_LINKS = columns(run_seq=LONG, drug_code=TEXT, document_link=TEXT)

CHECKS = StructType([field for field in OBSERVATIONS if field.name != "received_at"])

OUTCOMES = columns(
    run_seq=LONG,
    dpd_url=TEXT,
    response_id=LONG,
    attempt=INT,
    fetch_status=TEXT,
    pm_update_date=DATE,
    document_link=TEXT,
)

RUN_SUMMARIES = columns(
    run_seq=LONG, run_date=DATE, checked=LONG, dated=LONG, changed=LONG, errors=LONG
)

ERRORS = columns(run_seq=LONG, drug_code=TEXT, fetch_status=TEXT)

ALERTS = columns(run_seq=LONG, drug_code=TEXT, pm_update_date=DATE, dpd_url=TEXT)

ANNOUNCEMENTS = StructType(
    [*ALERTS, *columns(link=TEXT, delivery_no=INT, digest_no=INT)]
)

DIGESTS = columns(
    run_seq=LONG,
    digest_no=INT,
    n_alerts=LONG,
    first_code=TEXT,
    last_code=TEXT,
    html=TEXT,
)

CURRENT_STATE = columns(
    drug_code=TEXT,
    pm_update_date=DATE,
    detected_on=DATE,
    last_status=TEXT,
    last_checked_on=DATE,
    n_changes=LONG,
    last_run_seq=LONG,
)

SNAPSHOT_ARCHIVE = StructType([*columns(line_id=LONG, run_seq=LONG), *SNAPSHOT])

REJECTED_LINES = StructType([*SNAPSHOT_LINES, *columns(reason=TEXT)])

REJECTED_RESPONSES = StructType([*RESPONSES, *columns(reason=TEXT)])

PAGE_OUTCOMES = columns(
    dpd_url=TEXT, run_seq=LONG, attempt=INT, fetch_status=TEXT, pm_update_date=DATE
)

COUNTED_REQUESTS = columns(
    response_id=LONG,
    window_start=TIME,
    answer_kind=TEXT,
    elapsed_ms=INT,
    fetched_on=DATE,
)

FETCH_HEALTH = columns(
    window_start=TIME,
    n_responses=LONG,
    n_pages=LONG,
    n_retryable=LONG,
    n_other=LONG,
    max_elapsed_ms=INT,
)
