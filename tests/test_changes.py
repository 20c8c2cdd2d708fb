"""Compare change detection with a sequential reference implementation on all short sequences."""

from itertools import product

import pytest

from changewatch.operators import changes
from changewatch.operators.checks import dedupe_observations
from changewatch.operators.history import last_known, parse_history
from tests.builders import (
    A,
    B,
    C,
    change_log,
    change_log_row,
    observation,
    observations,
    rows,
    run_day,
)

# For each code: the date in the change log, then the dates observed in five runs.
SEQUENCES = {str(n): dates for n, dates in enumerate(product([None, A, B], repeat=6))}


@pytest.fixture(scope="module")
def checks(spark):
    records = [
        observation(code, date, run)
        for code, dates in SEQUENCES.items()
        for run, date in enumerate(dates[1:], start=1)
    ]
    return dedupe_observations(observations(spark, *records))


@pytest.fixture(scope="module")
def history(spark):
    records = [
        change_log_row(code, dates[0], run_day(0))
        for code, dates in SEQUENCES.items()
        if dates[0]
    ]
    return parse_history(change_log(spark, *records))


def reference_changes(is_confirmed=lambda prior_dates, date: True):
    for code, (last_known, *dates) in SEQUENCES.items():
        for run, date in enumerate(dates, start=1):
            if (
                date
                and date != last_known
                and is_confirmed([day for day in dates[: run - 1] if day], date)
            ):
                yield code, run, date, last_known
                last_known = date


def collect_changes(changes_df):
    return rows(
        changes_df, "drug_code", "run_seq", "pm_update_date", "pm_update_date_old"
    )


def test_change_flags_match_sequential_reference(checks, history):
    flagged_df = changes.flag_changes(checks, last_known(history))
    assert flagged_df.count() == checks.count()
    assert collect_changes(changes.changed_rows(flagged_df)) == sorted(
        reference_changes()
    )
    assert collect_changes(
        changes.detect_changes(checks, last_known(history))
    ) == sorted(reference_changes())


def test_confirmed_change_requires_two_consecutive_successful_checks(checks, history):
    expected = reference_changes(lambda prior_dates, date: prior_dates[-1:] == [date])
    assert collect_changes(
        changes.confirm_changes(checks, last_known(history))
    ) == sorted(expected)


def test_classifies_changes_by_kind(checks, history):
    def get_expected_kind(code, run, new_date, old_date):
        if old_date is None:
            return "first"
        if new_date in SEQUENCES[code][:run]:
            return "return"
        return "forward" if new_date > old_date else "backward"

    changes_df = changes.detect_changes(checks, last_known(history))
    classified_df = changes.classify_changes(changes_df, history)
    expected = [
        (*change[:2], get_expected_kind(*change)) for change in reference_changes()
    ]
    assert rows(classified_df, "drug_code", "run_seq", "kind") == sorted(expected)


@pytest.mark.parametrize("batches", [[(1, 5)], [(1, 2), (1, 2), (2, 5), (1, 3)]])
def test_state_merge_is_idempotent_and_independent_of_batching(
    checks, history, batches
):
    state = changes.initial_state(last_known(history))
    for first, last in batches:
        state = changes.merge_into_state(
            state, checks.filter(f"run_seq BETWEEN {first} AND {last}")
        )

    expected = {
        code: (dates[0], dates[0] and run_day(0), 0)
        for code, dates in SEQUENCES.items()
    }
    for code, run, date, _ in reference_changes():
        expected[code] = (date, run_day(run), expected[code][2] + 1)
    for row in state.collect():
        assert (row.pm_update_date, row.detected_on, row.n_changes) == expected.pop(
            row.drug_code
        )
        assert row.last_status == ("OK" if SEQUENCES[row.drug_code][-1] else "FAILED")
        assert row.last_checked_on == run_day(5)
    assert not expected


@pytest.mark.parametrize("columns", [(), ("fetch_status",), ("checked_on",)])
def test_dedupe_prefers_null_then_latest_date_within_run(spark, columns):
    code_dates = [("1", A), (" 1", B), ("2", C), ("2", None)]
    df = observations(spark, *[observation(code, date) for code, date in code_dates])
    deduped_df = dedupe_observations(df, columns)
    assert rows(deduped_df, "drug_code", "pm_update_date", "n_rows") == [
        ("1", B, 2),
        ("2", None, 2),
    ]


def test_dedupe_takes_all_values_from_same_row(spark):
    df = observations(
        spark,
        observation("1", A, fetch_status="A"),
        observation("1", B, fetch_status="OK", dpd_url="z", checked_on=C),
        observation("1", B, fetch_status="OK_FALLBACK", dpd_url="a", checked_on=A),
    )
    deduped_df = dedupe_observations(df)
    assert rows(deduped_df, "fetch_status", "dpd_url", "checked_on") == [("OK", "z", C)]
