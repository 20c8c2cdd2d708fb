"""Extract dates, links and fields from the raw HTML of a product page.

Case-insensitive functions take a lowercased ``body_lower``, so each page is converted only once.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from changewatch.config import DEFAULT_RULES, DateRule, Rules
from changewatch.functions.dates import ISO_DATE, parse_date
from changewatch.functions.patterns import phrase_pattern, rule_pattern
from changewatch.functions.text import empty_to_null, strip, unescape_html

_DOCUMENT_LINK = r'href="([^"]*\.(?i:pdf))"'


def extract_rule_date_text(body_lower: Column, rule: DateRule) -> Column:
    """Extract the date string matched by a rule, or null. It may not be a valid date."""
    return empty_to_null(regexp_extract(body_lower, rule_pattern(rule), 1))


def extract_labelled_date_text(
    body_lower: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Extract the date string using the first matching rule. Later rules are not evaluated."""
    return coalesce(
        *[extract_rule_date_text(body_lower, rule) for rule in rules.date_rules]
    )


def first_rule_match(body_lower: Column, date_rules: dict[int, DateRule]) -> Column:
    """Like :func:`extract_labelled_date_text`, but return a string array of rule key and date."""
    # concat returns null when the rule does not match, avoiding a second search to test for that.
    matches = [
        concat(lit(f"{key} "), extract_rule_date_text(body_lower, rule))
        for key, rule in date_rules.items()
    ]
    return split(coalesce(*matches), " ")


def extract_any_date_text(body: Column) -> Column:
    """Extract the first YYYY-MM-DD string anywhere on the page, or null."""
    return empty_to_null(regexp_extract(body, ISO_DATE, 0))


def has_notice(body_lower: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the page states that no electronic monograph is available. Never null."""
    return coalesce(body_lower.rlike(phrase_pattern(rules.notice)), lit(False))


def extract_monograph_section(
    body_lower: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Extract the text from the first monograph mention to the footer; empty if not mentioned."""
    remainder = regexp_extract(
        body_lower, f"(?s){phrase_pattern(rules.section_start)}.*", 0
    )
    return regexp_replace(remainder, f"(?s){phrase_pattern(rules.section_end)}.*", "")


def extract_labelled_dates(section: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract all valid labelled dates, in order, from :func:`extract_monograph_section` output."""
    # The date group is optional so that a label without a date is skipped rather than retried.
    pattern = f"{phrase_pattern(rules.section_label)}[^0-9]*+({ISO_DATE})?"
    dates = transform(regexp_extract_all(section, lit(pattern)), parse_date)
    return array_compact(dates)


def document_links(body: Column) -> Column:
    """Extract all PDF links verbatim."""
    return regexp_extract_all(body, lit(_DOCUMENT_LINK))


def extract_first_document_link(body: Column) -> Column:
    """Extract the first PDF link, which points to the monograph, or null."""
    return empty_to_null(regexp_extract(body, _DOCUMENT_LINK, 1))


def extract_raw_field(body: Column, name: str) -> Column:
    """Extract the raw text of the first ``data-field`` with this name; empty if missing."""
    return regexp_extract(body, f'data-field="{re.escape(name)}">(?:([^<]*+)<)?', 1)


def clean_field_value(raw_value: Column) -> Column:
    """Unescape and trim a value from :func:`extract_raw_field`; return null if it is blank."""
    return empty_to_null(strip(unescape_html(raw_value)))
