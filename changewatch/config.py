"""Configuration for the monitored registry."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from typing import NamedTuple

CODE_PLACEHOLDER = "{code}"


class Run(NamedTuple):
    """One execution of the monitor. ``run_seq`` orders runs, including those on the same day."""

    run_seq: int
    run_date: dt.date


@dataclass(frozen=True)
class DateRule:
    """Match the ``anchors`` in order, then the first ``label`` whose next digit starts a date.

    Phrases are literal text. Matching is case-insensitive, and spaces match any run of whitespace.
    """

    anchors: tuple[str, ...]
    label: str = "Date"


@dataclass(frozen=True)
class Rules:
    """URL template, retry policy and parsing rules for a registry's pages."""

    url_template: str = "https://registry.example/info?lang=en&code={code}"

    # Text to match on the drug registry's pages: date rules in priority order, and the notice
    # shown when a monograph is unavailable.
    date_rules: tuple[DateRule, ...] = (
        DateRule(("Product Monograph",)),
        DateRule(("Veterinary", "Monograph")),
        DateRule(("Monograph",)),
    )
    notice: str = "Electronic product monograph is not available"

    # Delimiters of a page's monograph section, and the label that precedes its dates.
    section_start: str = "Monograph"
    section_end: str = "<footer"
    section_label: str = "Date"

    # Retry policy of the client that captures the pages. Backoff is linear: the delay after a
    # retryable response is the attempt number times the seconds configured here.
    max_retries: int = 5
    retryable_statuses: tuple[int, ...] = (403, 429, 500, 502, 503)
    retryable_errors: tuple[str, ...] = ("ConnectTimeout", "ReadTimeout")
    status_pause_seconds: int = 4
    error_pause_seconds: int = 5

    # A check counts as a network error if its status contains one of these.
    error_markers: tuple[str, ...] = ("ERR", "FAILED")

    def __post_init__(self) -> None:
        if self.url_template.count(CODE_PLACEHOLDER) != 1:
            raise ValueError(f"url_template must hold {CODE_PLACEHOLDER} exactly once")
        if not self.date_rules:
            raise ValueError("at least one date rule is needed")

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object. Omitted fields keep their defaults."""
        fields = json.loads(text)
        if "date_rules" in fields:
            fields["date_rules"] = [
                DateRule(**_lists_to_tuples(rule)) for rule in fields["date_rules"]
            ]
        return cls(**_lists_to_tuples(fields))

    @property
    def fallback_attempt(self) -> int:
        """Number of the final attempt, which follows the last retry and accepts any date."""
        return self.max_retries + 1

    @property
    def url_ends(self) -> tuple[str, str]:
        """The prefix and suffix around the code in a page URL."""
        prefix, suffix = self.url_template.split(CODE_PLACEHOLDER)
        return prefix, suffix


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


DEFAULT_RULES = Rules()
