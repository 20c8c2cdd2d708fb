"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import col, lit

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "ou", "ly", "wh", "ed", "st", "ea"],
    "de": ["sch", "ung", "ei", "ü", "ch", "ge", "keit", "ß", "zu", "pf"],
    "es": ["ción", "ñ", "os", "ll", "ado", "que", "ía", "rr", "ja", "co"],
    "ru": ["ов", "ни", "ст", "ая", "по", "ли", "же", "ть", "ко", "ра"],
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "fingerprint",
        "component_id",
        "first",
        "root",
        "count",
        "line",
        "lines",
    ),
    *(
        "line_nos",
        "size",
        "run",
        "score",
        "row_id",
        "seeded",
        "spans",
        "stays",
        "decision",
        "a.b",
    ),
)


def generate_text(seed, n_words=40, lang="en"):
    """Generate one line of synthetic words. Different seeds produce unrelated lines."""
    rng = random.Random(f"{lang} {seed}")
    syllable_counts = rng.choices(range(1, 5), k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def make_edge_case_records(long_text_words=60_000):
    """Return (id, text) pairs with nulls, blanks, a very long text, and duplicate rows and IDs."""
    return [
        (1, generate_text(1)),
        (2, None),
        (3, ""),
        (4, " \t\n\x0b"),
        (5, generate_text(5, long_text_words)),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(7)),
        (7, generate_text(77)),
        (None, generate_text(8)),
        (None, None),
        (-(2**63), "É\0 😀 ÀB\N{NO-BREAK SPACE}c."),
        (2**63 - 1, "One"),
    ]


def make_documents_df(spark, records, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from the records and add all ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(records), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def extra_columns_unchanged(df):
    values = (
        df.select(*[col(f"`{name}`") for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    return values == [("extra",) * len(CONFLICTING_COLUMNS)]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
