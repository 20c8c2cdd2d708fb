import datetime as dt
import sys
import unicodedata

import pytest
from pyspark.sql.functions import col

from changewatch import DateRule, Rules
from changewatch.functions import codes, dates, text
from tests.builders import A, B


def apply_to_values(spark, column_func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_func(col("value"))).collect()]


def test_whitespace_matches_unicode_definition():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {c for c in characters if unicodedata.category(c).startswith("Z")}
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_normalize_code_only_trims_whitespace(spark):
    expected = ["007", "a B", "1\n2", "nan", "123.0", "7\N{ZERO WIDTH SPACE}", "", None]
    padded = [code and text.WHITE_SPACE + code + text.WHITE_SPACE for code in expected]
    assert apply_to_values(spark, codes.normalize_code, padded) == expected


def test_whole_numbers_are_formatted_without_decimals(spark):
    numbers = [123.0, 100005114.0, 1e20, 1.5, float("nan"), float("inf"), None]
    expected = ["123", "100005114", "1" + "0" * 20, "1.5", None, "Infinity", None]
    assert apply_to_values(spark, codes.number_as_code, numbers, "double") == expected


def test_code_round_trips_through_url(spark):
    rules = Rules(url_template="https://other.example/é/{code}/info")
    values = ["007", 'a&b "c"', "/info"]
    urls = apply_to_values(spark, lambda code: codes.page_url(code, rules), values)
    assert urls[1] == 'https://other.example/é/a&b "c"/info'
    assert (
        apply_to_values(
            spark, lambda url: codes.extract_code_from_url(url, rules), urls
        )
        == values
    )
    candidates = [
        urls[0],
        "https://other.example/é/007",
        "https://else.example/007/info",
    ]
    assert apply_to_values(
        spark, lambda url: codes.is_page_url(url, rules), candidates
    ) == [True, False, False]


def test_parse_date_accepts_only_valid_yyyy_mm_dd(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    assert apply_to_values(spark, dates.parse_date, valid) == [
        dt.date.fromisoformat(day) for day in valid
    ]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-13-01",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
    ]
    invalid += [
        "2024-01-05 00:00:00",
        "2024-01-05T",
        "20240105",
        "2024",
        "+2024-01-05",
        "",
        None,
    ]
    assert set(apply_to_values(spark, dates.parse_date, invalid)) == {None}


def test_change_flag_is_set_for_first_or_different_date(spark):
    cases = [
        (A, None, 1),
        (A, A, 0),
        (B, A, 1),
        (A, B, 1),
        (None, A, 0),
        (None, None, 0),
    ]
    df = spark.createDataFrame(cases, "new date, old date, expected int")
    flags = df.select("expected", dates.change_flag(col("new"), col("old"))).collect()
    assert all(expected == flag for expected, flag in flags)


def test_quarter_end_returns_last_day_of_quarter(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 6, 30), dt.date(2024, 10, 1)]
    ends = apply_to_values(
        spark, lambda day: dates.quarter_end(dates.quarter_number(day)), days, "date"
    )
    assert ends == [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 12, 31)]


def test_slot_start_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Toronto"})
    dst_gap_timestamp = dt.datetime(2025, 3, 9, 2, 29, 59, 999999)
    timestamps = [dst_gap_timestamp, dt.datetime(1969, 12, 31, 23, 45)]
    starts = apply_to_values(
        spark, lambda ts: dates.slot_start(ts, 15), timestamps, "timestamp_ntz"
    )
    assert starts == [dt.datetime(2025, 3, 9, 2, 15), timestamps[1]]
    with pytest.raises(ValueError):
        dates.slot_start(col("value"), 7)


def test_html_is_escaped_and_unescaped_exactly_once(spark):
    plain = '&lt;<a b="c">'
    escaped = "&amp;lt;&lt;a b=&quot;c&quot;&gt;"
    assert apply_to_values(spark, text.escape_html, [plain]) == [escaped]
    assert apply_to_values(spark, text.unescape_html, [escaped]) == [plain]


def test_rules_are_parsed_from_json_and_validated():
    rules_json = (
        '{"date_rules": [{"anchors": ["a", "b"]}], "retryable_statuses": [504]}'
    )
    rules = Rules.from_json(rules_json)
    assert rules == Rules(date_rules=(DateRule(("a", "b")),), retryable_statuses=(504,))
    with pytest.raises(ValueError):
        Rules(url_template="https://registry.example/")
    with pytest.raises(ValueError):
        Rules(date_rules=())
