import random
import re
import time

from pyspark.sql.functions import lower

from changewatch import DateRule, schemas
from changewatch.functions import pages
from changewatch.operators import extraction, page_quality
from tests.builders import (
    NOTICE,
    URL_PREFIX,
    A,
    B,
    C,
    make_df,
    make_page,
    response,
    responses,
    rows,
)


def make_rules_df(spark, *rules):
    columns = schemas.EXTRACTION_RULES.names
    records = [dict(zip(columns, rule, strict=True)) for rule in rules]
    return make_df(spark, schemas.EXTRACTION_RULES, records)


def test_page_dates_returns_matching_rule_and_date(spark):
    cases = {
        "Product Monograph Date: 2024-05-06": (1, "2024-05-06", C),
        "PRODUCT\nmonograph\n<b>date</b> 2024-05-06": (1, "2024-05-06", C),
        "Monograph Date 2020-01-02 Product Monograph Date 2024-05-06": (
            1,
            "2024-05-06",
            C,
        ),
        "Monograph Date 2020-01-02 Veterinary Monograph Date 2024-05-06": (
            2,
            "2024-05-06",
            C,
        ),
        "Product&nbsp;Monograph Date 2024-05-06": (3, "2024-05-06", C),
        "Product Monograph Date 2020-01-02 Date 2024-05-06": (1, "2020-01-02", A),
        "Product Monograph updated 2024-05-06": (1, "2024-05-06", C),
        "Product Monograph Date <h2>2020-01-02</h2> Date 2024-05-06": (
            1,
            "2024-05-06",
            C,
        ),
        "Product Monograph Date <h2>2024-05-06</h2>": (None, None, None),
        "Product Monograph Date: 2024-02-30": (1, "2024-02-30", None),
        f"{NOTICE}. Date modified: 2024-05-06": (1, "2024-05-06", C),
        "Date 2024-05-06 Product Monograph": (None, None, None),
        None: (None, None, None),
    }
    result_df = extraction.page_dates(
        responses(spark, *[response("1", body) for body in cases])
    )
    actual = rows(result_df, "response_id", "rule_no", "date_text", "pm_update_date")
    assert [row[1:] for row in actual] == list(cases.values())


def reference_extract(body, rule):
    """Extract the date text by scanning each position. Only supports rules without spaces."""
    body, start = body.lower(), 0
    for anchor in rule.anchors:
        if (start := body.find(anchor, start)) < 0:
            return None
        start += len(anchor)
    for position in range(start, len(body)):
        if body.startswith(rule.label, position):
            rest = body[position + len(rule.label) :]
            if match := re.match(r"\D*(\d{4}-\d\d-\d\d)", rest):
                return match[1]
    return None


def test_rules_match_reference_implementation_on_random_text(spark):
    rules = [
        DateRule(("ab",), "a"),
        DateRule(("a", "a"), "aba"),
        DateRule(("é(", "b"), "b"),
        DateRule(("b",), "a1a"),
        DateRule((), "1"),
        DateRule(("ab",), ""),
    ]
    parts = [
        "a",
        "A",
        "b",
        "ab",
        "a1",
        "É(",
        "1",
        "\n",
        "2020-01-02",
        "2024-05-06",
        "1999-12",
    ]
    rng = random.Random(0)
    bodies = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    date_exprs = [pages.extract_rule_date_text(lower("body"), rule) for rule in rules]
    for body, *actual in df.select("body", *date_exprs).collect():
        assert actual == [reference_extract(body, rule) for rule in rules], body


def test_large_pages_with_repeated_keywords_are_fully_parsed_within_time_limit(spark):
    # Synthetic pages of about 2 MB, on which backtracking regexes would take hours or overflow.
    fragments = [
        "Veterinary Product Monograph Date ",
        "Monograph Date 1 ",
        'data-field="brand">',
    ]
    fillers = [fragment * 60_000 for fragment in fragments]
    df = responses(
        spark,
        *[response("1", filler + "1") for filler in fillers],
        *[response("2", filler + make_page(C)) for filler in fillers],
    )
    start_time = time.monotonic()
    assert (
        rows(extraction.page_dates(df), "pm_update_date") == [(None,)] * 3 + [(C,)] * 3
    )
    assert rows(extraction.latest_page_dates(df), "latest_date") == [(C,)] * 3
    assert rows(extraction.product_register(df), "dpd_url") == [(URL_PREFIX + "2",)]
    assert time.monotonic() - start_time < 60


def test_latest_date_is_extracted_only_from_monograph_section(spark):
    df = responses(
        spark,
        response("1", f"Date 2030-01-01 monograph Date {B} Date {A} Date {C} Date {B}"),
        response("2", f"Monograph Date 2023-02-29 Date {A} <FOOTER> Date {C}"),
        response("3", f"Monograph Date <footer> {C}"),
        response("4", f"Date {C}"),
    )
    assert rows(extraction.latest_page_dates(df)) == [(1, B, C, 3), (2, A, A, 1)]


def test_rule_sets_apply_independently_for_any_number_of_passes(spark):
    rules_df = make_rules_df(
        spark,
        (1, "ranked", 9, "x", None, "first"),
        (2, "other", 1, "absent", None, "first"),
        (3, "ranked", 1, "x", "(é.*)", "second"),
        (4, "ranked", 1, "x", None, "third"),
        (5, "other", 2, "x", None, "third"),
    )
    df = responses(spark, response("1", f"X first {A} (É.*) second {B} third {C}"))
    expected = [(1, "other", 5, str(C), C), (1, "ranked", 3, str(B), B)]
    for rules_per_pass in (1, 2, 5, 200):
        assert (
            rows(extraction.apply_rule_sets(df, rules_df, rules_per_pass)) == expected
        )


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    rules_df = make_rules_df(
        spark,
        (1, "greek", 1, "ΟΔΟΣ", "10 µg", "Révision"),
        (2, "turkish", 1, "Kısa Ürün Bilgisi", None, "TARİH"),
    )
    df = responses(
        spark,
        response("1", f"οδοσα {'10 µg révision'.upper()} {A}"),
        response("2", f"KISA ÜRÜN BİLGİSİ tarih {B}"),
    )
    assert rows(extraction.apply_rule_sets(df, rules_df), "pm_update_date") == [
        (A,),
        (B,),
    ]


def test_product_register_takes_all_fields_from_latest_page_with_brand(spark):
    df = responses(
        spark,
        response("1", 'data-field="brand">Old<data-field="holder">Old<', run=1),
        response(
            "1", 'data-field="brand">\n R&amp;amp;D <data-field="holder">cut off', run=2
        ),
        response("1", 'data-field="brand"> <data-field="brand">Second<', run=3),
        response(
            "1", 'data-field="brand">Broken<', run=4, error_kind="ChunkedEncodingError"
        ),
    )
    expected = [(URL_PREFIX + "1", 2, "R&amp;D", None, None, None)]
    assert rows(extraction.product_register(df)) == expected


def test_families_are_connected_components_over_shared_documents(spark):
    df = responses(
        spark,
        response("c", 'href="1.pdf"'),
        response("b", 'href="x href="1.pdf" href="2.PDF"'),
        response("a", 'href="2.PDF"'),
        response("d", 'href="2.pdf" HREF="1.pdf"'),
        response("e", 'href="1.pdf?page=2"'),
    )
    expected = [(URL_PREFIX + code, URL_PREFIX + "a", 3) for code in "abc"]
    expected.append((URL_PREFIX + "d", URL_PREFIX + "d", 1))
    assert rows(extraction.monograph_families(df)) == expected


def test_changed_link_with_same_date_is_silent_change(spark):
    versions = [(A, "1.pdf"), (A, "none"), (A, "2.pdf"), (A, "1.pdf"), (B, "3.pdf")]
    bodies = [make_page(date, f'href="{link}"') for date, link in versions]
    df = responses(
        spark, *[response("1", body, run) for run, body in enumerate(bodies)]
    )
    assert rows(page_quality.silent_document_changes(df).drop("dpd_url")) == [
        (2, 0, A, "1.pdf", "2.pdf"),
        (3, 2, A, "2.pdf", "1.pdf"),
    ]
