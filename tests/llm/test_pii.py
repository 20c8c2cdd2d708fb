"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from changewatch.llm import identifiers, pii, queries
from changewatch.llm.identifiers import KINDS, PatternSearch, mentions
from changewatch.llm.pii import BootstrapConfig, find_personal_data
from tests.builders import rows
from tests.comparison import get_sample_dir
from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text


def is_luhn_valid(digits):
    return (
        sum(int(c) for i, d in enumerate(digits[::-1]) for c in str(int(d) << i % 2))
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def make_phone_number(number):
    return f"+1 202 555 {number:04d}"


def run_pii_discovery(spark, texts, config=BootstrapConfig()):
    findings = find_personal_data(make_documents_df(spark, enumerate(texts)), config)
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in findings.spans.collect()
        for span in row.spans
        if not span.is_seed
    }, findings


def test_seed_spans_match_reference_regexes():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [*"a_@@..- \n+(é😀٣0", "b.c", "255.", "256", "1.2."]
    fragments += ["+1 202", "5550100", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        expected = find_reference_spans(text)
        assert [mention[:3] for mention in mentions(text) if mention.kind] == expected
        kind_counts.update(kind for kind, *_ in expected)
    assert min(kind_counts[kind] for kind in KINDS) > 50


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1(", "a:"])
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    assert [m.kind for m in mentions(f"{unit * 200_000} x me@example.org")].count(
        "email"
    ) >= 1


def test_values_found_by_trusted_patterns_bootstrap_new_patterns(spark, as_if_large):
    local_numbers = [f"555-01{n:02d}" for n in range(40)]
    texts = [
        f"{generate_text(n, 3)} Call me at {make_phone_number(n)}\n{generate_text(-n, 3)}"
        for n in range(1, 400)
    ]
    texts += [f"call me at {number}.\nHotline: {number}" for number in local_numbers]
    texts += ["HOTLINE 0800 4711", "Elsewhere, 0800 4711 again."]
    # Neither duplicates nor a word that also precedes other numbers should yield a trusted pattern.
    texts += [f"fax {make_phone_number(1)}"] * 200 + ["fax 123456"]
    texts += [
        f"number {value}"
        for n in range(30)
        for value in (make_phone_number(n), f"A-77{n:03d}")
    ]
    first_pass, _ = run_pii_discovery(spark, texts, BootstrapConfig(passes=1))
    assert first_pass == {("phone", number) for number in local_numbers}
    discovered, findings = run_pii_discovery(spark, texts)
    assert discovered == first_pass | {("phone", "0800 4711")}
    assert rows(findings.patterns, "pattern") == [
        ("at _",),
        ("hotline _",),
        ("me at _",),
    ]
    assert findings.spans.filter("size(spans) = 0").count() == 31


@pytest.mark.parametrize("max_shipped", [0, 1000])
def test_trusted_patterns_discover_values_in_any_format(
    spark, monkeypatch, max_shipped
):
    monkeypatch.setattr(pii, "MAX_SHIPPED_PATTERNS", max_shipped)
    texts = [f"write to user{n}@example.org" for n in range(40)]
    texts += ["Hello\nWrite to jane(at)example.com.", "write to j@x"]
    # On its own, "to" precedes too many ordinary words to be a reliable PII signal.
    texts += [f"went to {generate_text(n, 1)}" for n in range(100)]
    discovered, _ = run_pii_discovery(spark, texts)
    assert discovered == {("email", "jane(at)example.com"), ("email", "j@x")}


def reading_every_token(text):
    candidates, offset = [], 0
    for line in text.split("\n"):
        mention_spans = sorted(
            (mention[:3] for mention in mentions(line)), key=lambda span: span[1]
        )
        for _, start, end in identifiers._candidate_spans(
            re.finditer(r"[^\s=:]+", line), mention_spans, 1
        ):
            value = line[start:end]
            patterns = identifiers._context_patterns(line, start, end)
            if patterns and identifiers._context(value):
                candidates.append((None, offset + start, offset + end, value, patterns))
        offset += len(line) + 1
    return candidates


def test_checksum_prefilter_has_no_false_negatives():
    rng, n_matches = random.Random(0), 0
    # Synthetic fragments: unusual casing, marks and whitespace, and runs cut by the context window.
    fragments = [
        *"    \n\t\r\0=:.-_+(@«aB7ΣσςİıéK字😀𐐀٣\u0307\u00a0\u2028",
        " to ",
        " At ",
        "1.2.3.4",
    ]
    fragments += ["x" * 39, "Σ" * 77, "-" * 40, " " * 78]
    for _ in range(400):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5)]
        all_candidates = list(map(reading_every_token, texts))
        assert PatternSearch(None)(texts) == all_candidates
        all_patterns = sorted(
            {
                pattern
                for words in all_candidates
                for word in words
                for pattern in word[-1]
            }
        )
        subset = frozenset(rng.sample(all_patterns, len(all_patterns) // 5))
        expected = [
            [
                (*word, sorted(subset & set(patterns)))
                for *word, patterns in words
                if subset & set(patterns)
            ]
            for words in all_candidates
        ]
        assert PatternSearch(subset)(texts) == expected
        n_matches += sum(map(len, expected))
    assert n_matches > 2000


@pytest.mark.parametrize("patterns", [None, frozenset(), frozenset({"to _"})])
@pytest.mark.parametrize(
    "texts", [[], [""], ["", " -\n"], ["to", "jane"], ["to\njane"]]
)
def test_patterns_do_not_match_across_lines_or_texts(patterns, texts):
    assert PatternSearch(patterns)(texts) == [[] for _ in texts]


def test_extracts_context_only_for_words_adjacent_to_patterns(monkeypatch):
    search = PatternSearch(
        frozenset({"write to _", *(f"{generate_text(n, 1)} x _" for n in range(2000))})
    )
    texts = [
        f"{generate_text(n, 200)} write to jane {generate_text(-n, 200)}\n{generate_text(n)}"
        for n in range(1, 51)
    ]
    scanned_texts = []
    original_context = identifiers._context
    monkeypatch.setattr(
        identifiers,
        "_context",
        lambda text: scanned_texts.append(text) or original_context(text),
    )
    assert [[word.value for word in words] for words in search(texts)] == [
        ["jane"]
    ] * 50
    assert sum(map(len, scanned_texts)) < sum(map(len, texts)) / 10


def test_sample_spans_match_reference_regexes(spark):
    data_dir = get_sample_dir("sf0.01")
    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual_rows = rows(queries.personal_data_spans(spark, data_dir))
    for (doc_id, text), row in zip(texts, actual_rows, strict=True):
        spans = find_reference_spans(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert row == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )


def test_returns_one_row_per_edge_case_record(spark):
    records = [
        (doc_id, text and f"{text} 1.2.3.4@example.org")
        for doc_id, text in make_edge_case_records()
    ]
    actual_rows = find_personal_data(make_documents_df(spark, records)).spans.collect()
    spans = Counter(
        (row.doc_id, *[(s.kind, s.start, s.end) for s in row.spans])
        for row in actual_rows
    )
    assert spans == Counter(
        (doc_id, *find_reference_spans(text or "")) for doc_id, text in records
    )


def test_empty_input_returns_no_rows(spark):
    assert [
        df.collect() for df in find_personal_data(make_documents_df(spark, []))
    ] == [[], []]
