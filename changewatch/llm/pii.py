"""Detect PII by bootstrapping from identifiers with a known format.

The seeds are addresses, IP addresses, card numbers and phone numbers that pass format validation.
The words around any identifier-like string (an instance) are its patterns, such as
``call me at _``. Patterns and instances form a bipartite graph that Spark scores iteratively, as in
Agichtein and Gravano, "Snowball" (2000): a pattern is trusted if most of its distinct instances are
known to be of one kind, and an instance is accepted if trusted patterns match it. Accepted
instances then provide support for further patterns.

If any pattern is trusted, a second pass over the texts applies it to words of any shape and length.

Texts are never shuffled. The graph is deduplicated on (pattern, instance hash), so duplicate pages
neither add evidence nor cause skew.
"""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    xxhash64,
)

from changewatch.llm.batches import map_texts
from changewatch.llm.identifiers import KINDS, PatternSearch, mentions
from changewatch.sources.scratch import materialize, temporarily

# Max trusted patterns sent to tasks to prefilter lines. Above this limit, only the join is used.
MAX_SHIPPED_PATTERNS = 100_000

_MENTIONS = "array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"
_ARROW_MENTIONS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for accepting patterns and instances during bootstrapping.

    A pattern's confidence is the Wilson lower bound, at ``z`` standard errors, on the fraction of
    its instances that are of one kind. With the defaults, a pattern with one unknown instance needs
    10 seeds to be trusted. Both patterns and instances must reach ``min_confidence``.
    """

    passes: int = 3
    min_confidence: float = 0.6
    z: float = 1.96


class PiiFindings(NamedTuple):
    """The PII ``spans`` of every document, plus the trusted ``patterns`` for review."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiFindings:
    """Find identifiers in the full text of every row.

    The result has ``doc_id`` and ``spans``. Each span has ``kind``, ``start`` and ``end`` (in code
    points), ``confidence`` and ``is_seed``. Spans are sorted by start, then by ``KINDS`` order.
    Seeds of different kinds may overlap. Every occurrence of a discovered instance is flagged;
    confidence ties between kinds go to the alphabetically last one.

    Words under 6 characters, or with neither a digit nor an at sign, may be ordinary words. They
    are flagged only where they match a pattern that stays trusted with them counted as instances.

    Each input row produces one output row, even if its ID is null or duplicated. Null and empty
    texts have no spans. Other columns are dropped, and an empty input returns no rows.
    """
    scanned = _scan(docs)
    mentions_df = scanned.select("row_id", inline("mentions"))
    labeled, patterns = _bootstrap(mentions_df, config)
    discovered = (
        mentions_df.filter(isnull("kind"))
        .drop("kind")
        .join(labeled, "instance")
        .groupBy("row_id")
        .agg(
            collect_list(_span_struct(struct("*"), col("confidence"), False)).alias(
                "discovered"
            )
        )
    )
    seed_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: _span_struct(mention, lit(1.0), True),
    )
    inferred_spans = [coalesce(name, array()) for name in ("discovered", "words")]
    spans = sort_array(concat(seed_spans, *inferred_spans))
    spans = transform(spans, lambda span: span.dropFields("kind_no")).alias("spans")
    context_matches = _find_context_matches(docs, patterns, config)
    annotated = scanned.join(discovered, "row_id", "left").join(
        context_matches, "doc_key", "left"
    )
    return PiiFindings(annotated.select("doc_id", spans), patterns.drop("support"))


def _find_context_matches(
    docs: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the spans of ``words`` identifiable only by their context, for each ``doc_key``."""
    rows = (
        patterns.select("pattern").distinct().limit(MAX_SHIPPED_PATTERNS + 1).collect()
    )
    prefilter = (
        frozenset(name for (name,) in rows)
        if len(rows) <= MAX_SHIPPED_PATTERNS
        else None
    )
    candidates = (
        _scan(docs if rows else docs.limit(0), PatternSearch(prefilter))
        .select("doc_key", inline("mentions"))
        .select(
            "doc_key", "start", "end", "instance", explode("patterns").alias("pattern")
        )
    )
    word_counts = candidates.groupBy("pattern").agg(
        count_distinct("instance").alias("n_words")
    )
    confidence = _wilson_lower_bound(
        col("support"), col("n_instances") + col("n_words"), config.z
    )
    trusted = (
        patterns.join(word_counts, "pattern")
        .select("pattern", "kind", F.round(confidence, 6).alias("confidence"))
        .filter(col("confidence") >= config.min_confidence)
    )
    return (
        candidates.join(materialize(trusted, "word-patterns"), "pattern")
        .groupBy("doc_key", "start", "end")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("doc_key", "start", "end", "best.*")
        .groupBy("doc_key")
        .agg(
            collect_list(_span_struct(struct("*"), col("confidence"), False)).alias(
                "words"
            )
        )
    )


def _scan(docs: DataFrame, search: PatternSearch | None = None) -> DataFrame:
    """Extract each row's mentions, using ``search`` if given. Values are stored only as hashes."""

    def extract_mentions(chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        mentions_per_text = (
            search(texts) if search else [list(mentions(text)) for text in texts]
        )
        return pa.array(mentions_per_text, _ARROW_MENTIONS)

    def hash_value(mention: Column) -> Column:
        return mention.withField("instance", unhex(md5(mention.value))).dropFields(
            "value"
        )

    scanned = docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("doc_key"),
        map_texts(extract_mentions, col("text"), _MENTIONS).alias("mentions"),
    )
    scanned = scanned.withColumn("mentions", transform("mentions", hash_value))
    return materialize(
        scanned.withColumn("row_id", monotonically_increasing_id()), "mentions"
    )


def _bootstrap(
    mentions_df: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted instances and trusted patterns, each with a kind and confidence."""
    seeds = mentions_df.filter(col("kind").isNotNull()).groupBy("instance")
    seeds = seeds.agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
    labeled = materialize(seeds, "seeds")
    edges = mentions_df.select(
        explode("patterns").alias("pattern"), "instance"
    ).distinct()
    with temporarily(edges, "contexts") as edges:
        # Most patterns have too few instances to be trusted even if all are seeds, so prune them.
        counts = edges.groupBy("pattern").agg(count("*").alias("n_instances"))
        max_confidence = _wilson_lower_bound(
            col("n_instances"), col("n_instances"), config.z
        )
        counts = materialize(
            counts.filter(max_confidence >= config.min_confidence), "pattern-sizes"
        )
        graph = materialize(edges.join(counts, "pattern"), "pattern-graph")
    for _ in range(max(config.passes, 1)):
        patterns = materialize(
            _select_trusted_patterns(graph, labeled, config), "patterns"
        )
        new_instances = materialize(
            _score_instances(graph, patterns).join(labeled, "instance", "anti"),
            "instances",
        )
        if new_instances.isEmpty():
            break
        labeled = labeled.unionByName(new_instances)
    return labeled, patterns


def _select_trusted_patterns(
    graph: DataFrame, labeled: DataFrame, config: BootstrapConfig
) -> DataFrame:
    confidence = _wilson_lower_bound(
        F.sum("confidence"), F.max("n_instances"), config.z
    )
    return (
        graph.join(labeled, "instance")
        .groupBy("pattern", "kind")
        .agg(
            F.max("n_instances").alias("n_instances"),
            F.sum("confidence").alias("support"),
            F.round(confidence, 6).alias("confidence"),
        )
        .filter(col("confidence") >= config.min_confidence)
    )


def _score_instances(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """Label each matched instance with the kind and confidence of its best trusted pattern.

    The patterns of one mention overlap, so they are not counted as independent evidence.
    """
    matches = graph.select("pattern", "instance").join(patterns, "pattern")
    best = matches.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    margin = z * sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _span_struct(mention: Column, confidence: Column, is_seed: bool) -> Column:
    """Build a span struct whose leading fields are its sort key."""
    return struct(
        mention.start.alias("start"),
        array_position(array(*map(lit, KINDS)), mention.kind).alias("kind_no"),
        mention.end.alias("end"),
        mention.kind.alias("kind"),
        confidence.alias("confidence"),
        lit(is_seed).alias("is_seed"),
    )
