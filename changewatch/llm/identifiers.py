"""Detect personal identifiers (PII) in a text by format, along with other candidate identifiers.

Every search runs in linear time, even on megabytes of letters or digits with no delimiter.
"""

import re
import string
import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

from changewatch.llm.words import mix64

KINDS = ("email", "ip", "card", "phone")

# Formats of email addresses, IPv4 addresses, card numbers and international phone numbers.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TELLTALE = re.compile(r"[0-9@]")
# A word with a digit or an at sign, and any groups of digits that follow it.
_CANDIDATE = re.compile(
    r"(?<![^\s=:])[^\s=:0-9@]*+[0-9@][^\s=]*+(?:(?<=[0-9)]) \(?[0-9]\S*+)*+"
)
_ENCLOSING = string.punctuation.replace("+", "")
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 80
_TOKEN = re.compile(r"[^\s=:]++")
_ZEROS = str.maketrans(string.digits, "0" * 10)

_ENDS_TOKEN, _ENDS_LINE = 1, 2
# Lowercasing this letter appends a combining mark, which ends the word.
_DOTTED_I = ord("İ")
# Checksum multiplier that distinguishes a token's right context from its left context.
_AFTER = np.uint32(0x9E3779B1)
_SIEVE_BITS = 20


class Mention(NamedTuple):
    """A text span in code points, its ``kind`` if the format is known, and its context patterns."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def mentions(text: str) -> Iterator[Mention]:
    """Yield all identifiers with a known format, and other words that look like identifiers."""
    for offset, line in _candidate_lines(text):
        seeds = sorted(seed_spans(line), key=lambda span: span[1])
        for kind, start, end in (
            *seeds,
            *_candidate_spans(_CANDIDATE.finditer(line), seeds),
        ):
            patterns = _context_patterns(line, start, end)
            yield Mention(kind, offset + start, offset + end, line[start:end], patterns)


class PatternSearch:
    """Find tokens skipped by :func:`mentions` whose context is in ``patterns`` (None matches all).

    The contexts of all tokens are first reduced to checksums, at a cost independent of the number
    of patterns. Only tokens whose checksum matches a pattern's are then verified individually.
    """

    def __init__(self, patterns: frozenset[str] | None):
        self.patterns = patterns
        contexts = [
            context for pattern in patterns or () for context in pattern.split("_")
        ]
        sums = np.array(
            [
                _classify_characters(context)[1].sum(dtype=np.uint32)
                for context in contexts
            ],
            np.uint32,
        )
        self.checksums = np.unique(sums[::2] + sums[1::2] * _AFTER)

    def __call__(self, texts: list[str]) -> list[list[Mention]]:
        """Return the matching mentions for each text."""
        joined_text = "\n".join([*texts, ""])
        offsets = [0, *accumulate(len(text) + 1 for text in texts)]
        results: list[list[Mention]] = [[] for _ in texts]
        for (line_start, line_end), tokens in groupby(
            self._likely_tokens(joined_text), lambda token: token[:2]
        ):
            line, row = (
                joined_text[line_start:line_end],
                bisect_right(offsets, line_start) - 1,
            )
            matches = (_TOKEN.match(line, start - line_start) for _, _, start in tokens)
            results[row] += self._confirmed(line, matches, line_start - offsets[row])
        return results

    def _likely_tokens(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Return (line start, line end, token start) for each token that may match a pattern."""
        codes, weights, boundaries = _classify_characters(text)
        is_word_start = weights != 0
        is_word_start[1:] &= ~is_word_start[:-1] | (codes[:-1] == _DOTTED_I)
        starts = np.flatnonzero(is_word_start)
        terminators = np.maximum.reduceat(boundaries, starts)
        # A token may contain several words. Its contexts precede the first and follow the last.
        last_word = np.flatnonzero(terminators != 0)
        first_word = np.append(0, last_word + 1)[:-1]
        if self.patterns is not None:
            # A word truncated by the context window has a different checksum, so always verify.
            padded = np.concatenate([[0, 0], starts, [len(text)] * 3])
            context_width = np.maximum(
                starts[first_word] - padded[first_word],
                padded[5:][last_word] - starts[last_word],
            )
            is_candidate = context_width > _CONTEXT_CHARS
            word_sums = np.add.reduceat(weights, starts, dtype=np.uint32)
            for checksums in _context_checksums(
                word_sums, terminators != _ENDS_LINE, first_word, last_word
            ):
                is_candidate[self._known(checksums)] = True
            first_word = first_word[is_candidate]
        token_ends = np.append(-1, np.flatnonzero(boundaries != 0))
        line_ends = np.append(-1, np.flatnonzero(boundaries == _ENDS_LINE))
        token_idx, line_idx = (
            np.searchsorted(ends, starts[first_word])
            for ends in (token_ends, line_ends)
        )
        return zip(
            *np.array(
                [
                    line_ends[line_idx - 1] + 1,
                    line_ends[line_idx],
                    token_ends[token_idx - 1] + 1,
                ]
            ).tolist()
        )

    def _known(self, checksums: np.ndarray) -> np.ndarray:
        """Return the indices of the checksums that match a pattern's checksum."""
        prefilter = np.zeros(2**_SIEVE_BITS, bool)
        prefilter[self.checksums >> 32 - _SIEVE_BITS] = True
        candidates = np.flatnonzero(prefilter.take(checksums >> 32 - _SIEVE_BITS))
        positions = np.searchsorted(self.checksums, checksums[candidates])
        return candidates[
            self.checksums.take(positions, mode="clip") == checksums[candidates]
        ]

    def _confirmed(
        self, line: str, tokens: Iterable[re.Match], offset: int
    ) -> Iterator[Mention]:
        existing_spans = sorted(
            (mention[:3] for mention in mentions(line)), key=lambda span: span[1]
        )
        for _, start, end in _candidate_spans(tokens, existing_spans, 1):
            value, patterns = line[start:end], _context_patterns(line, start, end)
            if self.patterns is not None:
                patterns = [pattern for pattern in patterns if pattern in self.patterns]
            if patterns:
                yield Mention(None, offset + start, offset + end, value, patterns)


def seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that are valid."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_sign_pos = domain.start()
        start = min_start + len(text[min_start:at_sign_pos].rstrip(_MAILBOX_CHARACTERS))
        min_start = domain.end() if start < at_sign_pos else at_sign_pos
        if start < at_sign_pos:
            yield "email", start, domain.end()
    for kind, regex, is_valid in (
        ("ip", _IP, _is_valid_ip),
        ("card", _CARD, _is_valid_card),
        ("phone", _PHONE, _is_valid_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _is_valid_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for lines with a digit or an at sign. Identifiers never span lines."""
    end = 0
    while match := _TELLTALE.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _candidate_spans(
    matches: Iterable[re.Match],
    seeds: list[tuple[str, int, int]],
    min_chars: int = _MIN_CANDIDATE_CHARS,
) -> Iterator[tuple[None, int, int]]:
    seed_starts = [start for _, start, _ in seeds]
    max_seed_ends = [0, *accumulate((end for _, _, end in seeds), max)]
    for match in matches:
        start = match.end() - len(match[0].lstrip(_ENCLOSING))
        end = match.start() + len(match[0].rstrip(_ENCLOSING))
        is_disjoint = max_seed_ends[bisect_right(seed_starts, end - 1)] <= start
        if is_disjoint and end - start >= min_chars:
            yield None, start, end


def _context_patterns(line: str, start: int, end: int) -> list[str]:
    """Build a span's context patterns: one or two words before, two after, and one on each side."""
    before = _context(line[max(start - _CONTEXT_CHARS, 0) : start])[-2:]
    after = _context(line[end : end + _CONTEXT_CHARS])[:2]
    contexts = [(before, []), (before[-1:], []), (before[-1:], after[:1]), ([], after)]
    return sorted(
        {" ".join([*left, "_", *right]) for left, right in contexts if left or right}
    )


def _context(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().translate(_ZEROS))


def _context_checksums(
    word_sums: np.ndarray,
    has_next: np.ndarray,
    first_word: np.ndarray,
    last_word: np.ndarray,
) -> list[np.ndarray]:
    """Compute checksums (sums of weights) of the four :func:`_context_patterns` of each token."""
    has_previous = np.roll(has_next, 1)
    before = np.roll(word_sums, 1) * has_previous
    after = np.roll(word_sums, -1) * has_next * _AFTER
    two_before = before + np.roll(before, 1) * has_previous
    two_after = after + np.roll(after, -1) * has_next
    return [
        two_before[first_word],
        before[first_word],
        before[first_word] + after[last_word],
        two_after[last_word],
    ]


def _classify_characters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's code point, checksum weight (0 outside words) and boundary type."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    weights, boundaries = _character_tables(int(codes.max(initial=127)).bit_length())
    return codes, weights[codes], boundaries[codes]


@cache
def _character_tables(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    codes = range(min(2**n_bits, sys.maxunicode + 1))
    # Sigma has two context-dependent lowercase forms, so give both the same weight.
    forms = ("".join(_context(chr(code))).replace("ς", "σ") for code in codes)
    folded_codes = np.fromiter((ord(form or "\0") for form in forms), np.uint64)
    boundaries = np.array(
        [0 if _TOKEN.match(chr(code)) else _ENDS_TOKEN for code in codes], np.uint8
    )
    boundaries[ord("\n")] = _ENDS_LINE
    return (mix64(folded_codes).astype(np.uint32) | 1) * (folded_codes != 0), boundaries
