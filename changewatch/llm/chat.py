"""Format conversations for training using a template's finite-state machine.

Conversations are split into parts with a bounded number of turns; nearly all fit in one part. For
each part, the machine is run from every state to build a small transition table. Composing these
tables validates a conversation of any length without collecting its turns in one place. Only
built-in expressions are used; text is shuffled once, and validation reads only turn numbers and roles.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    format_string,
    lit,
    map_from_arrays,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from changewatch.llm.chat_template import CHATML, ROLE, TEXT, ChatTemplate

TURNS_PER_PART = 256

# An invalid transition leads to a terminal error state: this prefix followed by the reason.
_ERROR_STATE_PREFIX = "unexpected "


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Returns one row per ``conv_id`` and ``part``, where ``part`` is the sort key in a conversation.
    ``segments`` lists each ``text`` span with its ``loss`` flag, and ``formatted`` is their
    concatenation. ``problem`` comes from :func:`validate_conversations`. Invalid conversations are
    still formatted, so the caller can decide how to handle them.

    Null texts and roles are treated as empty, and text is never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicates are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are dropped; empty input gives empty output.
    """
    parts = _group_turns_into_parts(turns, ("role", "text"), turns_per_part)
    segments = flatten(
        transform("turns", lambda turn: _render_segments(turn, template))
    )
    validation_results = validate_conversations(turns, template, turns_per_part)
    problems = validation_results.filter(col("problem").isNotNull()).toDF(
        "faulty_id", "problem"
    )
    return (
        parts.join(problems, col("conv_id").eqNullSafe(col("faulty_id")), "left")
        .select("conv_id", "part", segments.alias("segments"), "problem")
        .withColumn("formatted", array_join("segments.text", ""))
    )


def validate_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each ``conv_id`` with the first ``problem`` in its role sequence, or null if valid."""

    def run_from_state(state: str) -> Column:
        return aggregate(
            "turns", lit(state), lambda acc, turn: _next_state(acc, turn.role, template)
        )

    transition_map = _build_map_column(
        {state: run_from_state(state) for state in template.transitions}
    )
    part_transitions = _group_turns_into_parts(turns, ("role",), turns_per_part).select(
        "*", transition_map.alias("outcomes")
    )
    last_state = aggregate(
        array_sort(collect_list(struct("part", "outcomes")), _compare_by_part),
        lit(next(iter(template.transitions))),
        lambda state, part: coalesce(try_element_at(part.outcomes, state), state),
    )
    state = col("state")
    problem = when(state.startswith(_ERROR_STATE_PREFIX), state).when(
        ~state.isin(*template.final), concat(lit("ends in state "), state)
    )
    end_states = part_transitions.groupBy("conv_id").agg(last_state.alias("state"))
    return end_states.select("conv_id", problem.alias("problem"))


def _group_turns_into_parts(
    turns: DataFrame, fields: Sequence[str], turns_per_part: int
) -> DataFrame:
    """Group turns into rows of ``conv_id``, ``part`` and a sorted ``turns`` array.

    Bucketing by turn number distributes a long conversation across tasks. If turn numbers are
    heavily skewed, the bucket is sorted in one task, which can spill, and split into more parts.
    """
    turn = col("turn").cast("long")
    bucketed_turns = turns.select(
        "conv_id",
        coalesce(floor(turn / turns_per_part), lit(2**63 - 1)).alias("stretch"),
        struct(turn, *[coalesce(name, lit("")).alias(name) for name in fields]).alias(
            "row"
        ),
    )
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("row")) - 1
    )
    return (
        bucketed_turns.withColumn("piece", floor(row_index / turns_per_part))
        .groupBy("conv_id", "stretch", "piece")
        .agg(sort_array(collect_list("row")).alias("turns"))
        .select("conv_id", struct("stretch", "piece").alias("part"), "turns")
    )


def _compare_by_part(left: Column, right: Column) -> Column:
    return when(left.part < right.part, -1).otherwise(
        (left.part > right.part).cast("int")
    )


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    next_state = when(state.startswith(_ERROR_STATE_PREFIX), state)
    for source, transitions in template.transitions.items():
        for allowed_role, target in transitions.items():
            next_state = next_state.when(
                (state == source) & (role == allowed_role), target
            )
    return next_state.otherwise(
        format_string(f"{_ERROR_STATE_PREFIX}role '%s' in state %s", role, state)
    )


def _build_map_column(entries: dict[str, Column]) -> Column:
    return map_from_arrays(array(*map(lit, entries)), array(*entries.values()))


def _render_segments(turn: Column, template: ChatTemplate) -> Column:
    fields = {
        ROLE: _escape(turn.role, template, before=template.after(ROLE)[0]),
        TEXT: _escape(turn.text, template),
    }
    return array(
        *[
            struct(
                fields.get(content, lit(content)).alias("text"),
                turn.role.isin(*loss_roles).alias("loss"),
            )
            for content, loss_roles in template.segments
        ]
    )


def _escape(value: Column, template: ChatTemplate, before: str = "") -> Column:
    """Backslash-escape backslashes, each control string's second character, and ``before``."""
    second_char_patterns = [
        f"{re.escape(control[1])}(?<={re.escape(control[:2])})(?={re.escape(control[2:])})"
        for control in template.control_strings
    ]
    escape_pattern = "|".join([r"\\", *second_char_patterns, *map(re.escape, before)])
    return regexp_replace(value, escape_pattern, r"\\$0")
