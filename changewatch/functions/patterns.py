"""Build regular expressions for date rules that run in linear time on any page.

Chained lazy wildcards cause catastrophic backtracking over every anchor and label, so a page of a
few kilobytes that repeats the keywords without a date can stall a task for minutes. The patterns
built here match each anchor's first occurrence atomically and scan each span of text once.

Matching is made case-insensitive by lowercasing the input. Java tries a case-insensitive pattern
at every position but can skip ahead for a plain literal, so lowercasing a page once is faster even
for a single rule.
"""

import re

from changewatch.config import DateRule
from changewatch.functions.dates import ISO_DATE

SPACE = r"\p{IsWhite_Space}"

# Lowercase letters that share an uppercase form and are therefore treated as equivalent.
_CASE_EQUIVALENT_PAIRS = (
    "i\N{LATIN SMALL LETTER DOTLESS I}",
    "s\N{LATIN SMALL LETTER LONG S}",
    "\N{MICRO SIGN}\N{GREEK SMALL LETTER MU}",
    "\N{GREEK SMALL LETTER SIGMA}\N{GREEK SMALL LETTER FINAL SIGMA}",
)
_CASE_EQUIVALENT_CLASSES = {
    ord(letter): f"[{pair}]" for pair in _CASE_EQUIVALENT_PAIRS for letter in pair
}

# Dotted capital I is the only letter that lowercases to two characters: i and this combining dot.
_COMBINING_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"
_CASE_EQUIVALENT_CLASSES |= {
    ord(letter): f"[{_CASE_EQUIVALENT_PAIRS[0]}]{_COMBINING_DOT_ABOVE}?+"
    for letter in _CASE_EQUIVALENT_PAIRS[0]
}


def phrase_pattern(phrase: str) -> str:
    """Build a regex for a phrase in lowercased text, with spaces matching any run of whitespace."""
    phrase_lower = phrase.lower().replace(f"i{_COMBINING_DOT_ABOVE}", "i")
    words = [
        re.escape(word).translate(_CASE_EQUIVALENT_CLASSES)
        for word in phrase_lower.split(" ")
        if word
    ]
    # Match only one whitespace character at each end, leaving the rest for the adjacent phrase.
    prefix = SPACE if phrase.startswith(" ") else ""
    suffix = SPACE if words and phrase.endswith(" ") else ""
    return prefix + f"{SPACE}+?".join(words) + suffix


def rule_pattern(rule: DateRule) -> str:
    """Build a regex that captures a rule's date in group 1, which is unset if no date matches."""
    first_anchor, *other_anchors = [
        phrase_pattern(anchor) for anchor in rule.anchors
    ] or [""]
    label = phrase_pattern(rule.label)
    later_anchors = "".join(f"(?>.*?{anchor})" for anchor in other_anchors)
    if re.search("[0-9]", rule.label):
        # The label contains a digit, so the scan for the next digit cannot pass the next label.
        date_prefix = f".*?{label}[^0-9]*+"
    elif label:
        # Labels with no digit between them reach the same next digit, so only the first is tried.
        date_prefix = f"(?>.*?{label}[^0-9]*)+?"
    else:
        date_prefix = ".*?"
    # The remainder is optional so that the match succeeds at the first anchor and is not retried.
    return f"(?s){first_anchor}(?:{later_anchors}{date_prefix}({ISO_DATE}))?"
