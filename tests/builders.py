"""Builders for test records and DataFrames. All codes, pages and dates are synthetic."""

import datetime as dt

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from changewatch import schemas

URL_PREFIX = "https://registry.example/info?lang=en&code="
NOTICE = "Electronic product monograph is not available"
A = dt.date(2020, 1, 2)
B = dt.date(2022, 3, 4)
C = dt.date(2024, 5, 6)
NOON = dt.datetime(2025, 1, 1, 12)


def run_day(run):
    """Return the date of a run, assuming one run per day."""
    return NOON.date() + dt.timedelta(days=run)


def make_page(date, extra_html=""):
    return f"<h2>Product Monograph</h2><p>Date: {date}</p>{extra_html}"


def response(code, body=None, run=1, **fields):
    """Build a response record, defaulting to a successful first attempt."""
    timestamp = NOON + dt.timedelta(days=run)
    defaults = {
        "attempt": 1,
        "http_status": 200,
        "fetched_at": timestamp,
        "received_at": timestamp,
    }
    return {
        "dpd_url": URL_PREFIX + code,
        "body": body,
        "run_seq": run,
        **defaults,
        **fields,
    }


def observation(code, date, run=1, **fields):
    return {
        "drug_code": code,
        "dpd_url": URL_PREFIX + code.strip(),
        "pm_update_date": date,
        "fetch_status": "OK" if date else "FAILED",
        "checked_on": run_day(run),
        "run_seq": run,
        "received_at": NOON + dt.timedelta(days=run),
        **fields,
    }


def change_log_row(code, date, detected_on="2024-12-01", run=0, **fields):
    """Build a change log record. The change log stores dates as strings."""
    return {
        "drug_code": code,
        "pm_update_date": None if date is None else str(date),
        "detected_on": None if detected_on is None else str(detected_on),
        "dpd_url": URL_PREFIX + (code or "").strip(),
        "run_seq": run,
        **fields,
    }


def line(text, run=1, **fields):
    return {
        "line_text": text,
        "run_seq": run,
        "file_name": f"{run}.csv",
        "line_no": 2,
        **fields,
    }


def snapshot_line(code, date, flag=0, run=1):
    """Build a record for a well-formed snapshot CSV line."""
    return line(
        f"{code},{URL_PREFIX}{code},{date or ''},OK,{run_day(run)},,{flag}", run
    )


def calendar_entry(run, day=None):
    return {
        "run_seq": run,
        "run_date": day or run_day(run),
        "started_at": NOON,
        "launched_by": "schedule",
    }


def make_arrow_table(schema, records):
    """Build an Arrow table. IDs default to the 1-based row number and other fields to null."""
    records_with_ids = [
        {"response_id": i, "line_id": i, **row}
        for i, row in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(records_with_ids, to_arrow_schema(schema))


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def responses(spark, *records):
    return make_df(spark, schemas.RESPONSES, records)


def observations(spark, *records):
    return make_df(spark, schemas.OBSERVATIONS, records)


def change_log(spark, *records):
    return make_df(spark, schemas.CHANGE_LOG, records)


def make_lines_df(spark, *records):
    return make_df(spark, schemas.SNAPSHOT_LINES, records)


def calendar(spark, *records):
    return make_df(spark, schemas.RUN_CALENDAR, records)


def watchlist(spark, *entries):
    """Build a watchlist DataFrame from drug codes or full records."""
    records = [
        entry if isinstance(entry, dict) else {"drug_code": entry} for entry in entries
    ]
    return make_df(spark, schemas.WATCHLIST, records)


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
