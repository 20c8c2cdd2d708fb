import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from changewatch.llm import queries
from changewatch.llm.words import normalise_texts
from changewatch.sources import scratch
from tests.builders import rows


def normal(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


@cache
def trigrams(line):
    counts = Counter(line[i : i + 3] for i in range(len(line) - 2))
    return {f"{trigram}{n}" for trigram, count in counts.items() for n in range(count)}


def could_be_similar(a, b, rule):
    """Prefilter a pair: each edit changes the length by at most 1 and alters at most 3 trigrams."""
    max_length = max(len(a), len(b))
    max_edits = (1 - rule.min_similarity) * max_length + 1e-6
    if abs(len(a) - len(b)) > max_edits:
        return False
    return len(trigrams(a) & trigrams(b)) >= max_length - 2 - 3 * max_edits


def add_typos(line, rng, n_typos):
    for i in rng.sample(range(len(line)), n_typos):
        line = f"{line[:i]}x{line[i + 1 :]}"
    return line


def misspell_words(line, rng, n_words):
    words = line.split()
    for i in rng.sample(range(len(words)), n_words):
        words[i] = add_typos(words[i], rng, 1)
    return " ".join(words)


def replace_words(line, rng, n_words):
    words = line.split()
    for i in rng.sample(range(len(words)), n_words):
        words[i] = "other"
    return " ".join(words)


def add_words(line, rng, n_words):
    words = line.split()
    for _ in range(n_words):
        words.insert(rng.randrange(len(words)), "more")
    return " ".join(words)


def test_normalisation_keeps_only_words_and_single_spaces():
    lines = ["", "  ", " A,  b -- É\N{NO-BREAK SPACE}«c» ", "...", "x", "1.5\t字。字 "]
    assert normalise_texts(pa.array(lines)).to_pylist() == list(map(normal, lines))
    assert normalise_texts(pa.array(lines)[3:4]).to_pylist() == [""]


def add_random_edits(line, rng, n_edits):
    """Apply character insertions, deletions and substitutions at random positions."""
    for _ in range(n_edits):
        i = rng.randrange(len(line) + 1)
        inserted, n_deleted = rng.choice([("x", 0), ("", 1), ("字", 1)])
        line = line[:i] + inserted + line[i + n_deleted :]
    return line
