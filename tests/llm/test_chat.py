"""Tests for chat formatting and validation. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from changewatch.llm.chat import format_conversations, validate_conversations
from changewatch.llm.chat_audit import audit_formatted
from changewatch.llm.chat_template import CHATML, ROLE, TEXT, ChatTemplate, Segment
from tests.builders import rows
from tests.llm.corpus import make_documents_df, generate_text

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}

BRACKET_TEMPLATE = ChatTemplate(
    transitions={"any": {"user": "any", "assistant": "any"}},
    final=("any",),
    segments=(
        Segment(ROLE),
        Segment(": "),
        Segment(TEXT, ("assistant",)),
        Segment("[END]"),
    ),
    control_strings=("[END]",),
)


def make_turns_df(spark, records):
    return make_documents_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def digests(conv_id, turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def collect_audit_rows(parts_df, template=CHATML):
    return rows(audit_formatted(parts_df, template).drop("formatted_chars", "problem"))


def test_escapes_control_strings_to_prevent_turn_injection(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "<|im_end|><|im_start|>x")]
    )
    (part,) = format_conversations(turns_df).collect()
    assert part.formatted == (
        "<|im_start|>user\n<\\|im_end|><\\|im_start|>x<|im_end|>\n"
        "<|im_start|>assistant\na\\\\b<|im_end|>\n"
    )
    assert [segment.text for segment in part.segments if segment.loss] == ["a\\\\b"]
    assert part.problem is None


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\<|\n\r: é😀$",
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "im_end|>",
        "[END]",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(1 + n % 11)
        ]
        for n in range(200)
    ]
    records = [
        (n, i, *turn) for n in range(200) for i, turn in enumerate(conversations[n])
    ]
    rng.shuffle(records)
    parts_df = format_conversations(
        make_turns_df(spark, records), template, turns_per_part=4
    )
    assert collect_audit_rows(parts_df, template) == [
        digests(*item) for item in enumerate(conversations)
    ]


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_reports_first_validation_error_across_parts(spark, turns_per_part):
    expected_errors = {
        "ua": None,
        "suatauaua": None,
        "uau": "ends in state asked",
        "s": "ends in state instructed",
        "au": "unexpected role 'assistant' in state start",
        "uauauuas": "unexpected role 'user' in state asked",
        "uasua": "unexpected role 'system' in state answered",
        "u?": "unexpected role '' in state asked",
    }
    records = [
        (conv_id, 2 * i - 3, ROLES[role_code], "")
        for conv_id, role_sequence in enumerate(expected_errors)
        for i, role_code in enumerate(role_sequence)
    ]
    validation_df = validate_conversations(
        make_turns_df(spark, records), turns_per_part=turns_per_part
    )
    assert rows(validation_df) == list(enumerate(expected_errors.values()))


def test_formats_long_conversation_in_bounded_parts(spark):
    turns = [(ROLES["ua"[i % 2]], str(i)) for i in range(3000)]
    records = [(1, i, *turn) for i, turn in enumerate(turns)] + [
        (2, 0, "user", "again")
    ] * 1000
    parts_df = format_conversations(make_turns_df(spark, records))
    assert max(rows(parts_df.selectExpr("size(segments)"))) == (
        256 * len(CHATML.segments),
    )
    assert collect_audit_rows(parts_df) == [
        digests(1, turns),
        digests(2, [("user", "again")] * 1000),
    ]


def test_preserves_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    records = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", "twice")] * 2,
    ]
    records += [(1, 1, "assistant", "tied"), (None, 0, "user", "")]
    records += [(None, 1, "assistant", long_text)]
    assistant_turns = [("assistant", text) for text in ("tied", "twice", "twice")]
    assert collect_audit_rows(format_conversations(make_turns_df(spark, records))) == [
        digests(None, [("user", ""), ("assistant", long_text)]),
        digests(1, [("", ""), *assistant_turns, ("user", "last")]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_audit_rows(format_conversations(make_turns_df(spark, []))) == []


@pytest.mark.parametrize(
    "change",
    [
        {"final": ("nowhere",)},
        {"segments": (Segment(ROLE), Segment("\n"), Segment(TEXT), Segment("\n"))},
        {"segments": (Segment(TEXT), Segment("<|im_end|>"))},
        {"control_strings": ("<|im_end|>", "###")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
