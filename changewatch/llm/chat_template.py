"""Chat template definitions: allowed role transitions and the format of each turn."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

ROLE, TEXT = "{role}", "{text}"
ESCAPE = "\\"


class Segment(NamedTuple):
    """A literal, ``ROLE`` or ``TEXT`` segment, and the roles whose turns include it in the loss."""

    content: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, and the segments that it emits for every turn.

    ``transitions`` maps a state and role to the next state; its first key is the initial state. A
    conversation is valid if each turn has a transition and the last leads to a ``final`` state.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each control string. This is reversible and prevents content from being parsed as a marker.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final: tuple[str, ...]
    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]

    def __post_init__(self):
        targets = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if unknown := (targets | set(self.final)) - set(self.transitions):
            raise ValueError(f"undeclared states: {sorted(unknown)}")
        contents = [segment.content for segment in self.segments]
        if contents.count(ROLE) != 1 or contents.count(TEXT) != 1 or not all(contents):
            raise ValueError("a turn needs ROLE once, TEXT once and no empty segment")
        if self.after(ROLE) in ("", TEXT) or not self.after(TEXT).startswith(
            self.control_strings
        ):
            raise ValueError(
                "a literal must follow ROLE, and a control string must follow TEXT"
            )
        for control, other in product(self.control_strings, repeat=2):
            has_overlap = any(
                other.startswith(control[i:]) for i in range(1, len(control))
            )
            if has_overlap or len(control) < 2 or ESCAPE in control:
                raise ValueError(f"{control!r} cannot be escaped unambiguously")

    def after(self, field: str) -> str:
        """Return the content of the segment after ``ROLE`` or ``TEXT``, or "" if there is none."""
        contents = [*(segment.content for segment in self.segments), ""]
        return contents[contents.index(field) + 1]

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the unescaped role and text of each turn."""
        position = 0
        while position < len(formatted):
            turn = self._turn_pattern.match(formatted, position)
            if not turn:
                raise ValueError(f"no turn begins at character {position}")
            yield unescape(turn["role"]), unescape(turn["text"])
            position = turn.end()

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        field_patterns = {
            ROLE: rf"(?P<role>(?:\\.|[^\\{re.escape(self.after(ROLE)[0])}])*+)",
            TEXT: r"(?P<text>.*?)",
        }
        parts = [
            field_patterns.get(content, re.escape(content))
            for content, _ in self.segments
        ]
        return re.compile("".join(parts), re.DOTALL)


def unescape(escaped: str) -> str:
    """Remove backslash escaping from a role or text."""
    return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


# The ChatML format, with an optional system turn and loss computed on assistant text only.
CHATML = ChatTemplate(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final=("answered",),
    segments=(
        Segment("<|im_start|>"),
        Segment(ROLE),
        Segment("\n"),
        Segment(TEXT, loss_for=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)
