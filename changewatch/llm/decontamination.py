"""Detect benchmark contamination in training documents using spaced seeds.

A seed is the hash of the words that a fixed mask selects at a given position, so substituting the
unselected words does not change it. Document seeds are joined with benchmark seeds. Each hit gives
a candidate alignment of a document with an item, which is then verified word by word. An item that
is too short to allow substitutions uses the hash of all its words as a seed.

A bounded-size Bloom filter over the benchmark seeds prunes nearly all seeds of clean documents
before the join. It has no false negatives: a very large benchmark only adds false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
)

from changewatch.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    row_indices,
    to_struct_array,
)
from changewatch.llm.frames import (
    DOCUMENT_KEY,
    join_decisions,
    broadcast_if_small,
    select_keyed_texts,
    long_array,
)
from changewatch.llm.words import segmented_words
from changewatch.operators.scaling import with_pushdown_barrier
from changewatch.sources.scratch import materialize, temporarily

# Caps the Bloom filter at 32 MiB, or 256 bits per seed for a million seeds.
MAX_FILTER_BITS = 2**28

_FILTER_SHIFTS = (36, 18, 0)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS_SCHEMA = "words array<int>, seeds array<struct<seed: long, position: long>>"


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for deciding that a document contains a passage of a benchmark item.

    They overlap if, in some ``window`` of the item's words, at most ``max_substitutions`` differ
    from the document's. A shorter item is treated as one window, allowing as many substitutions as
    the masks are guaranteed to tolerate. Items under ``min_words`` must match exactly and in full.
    The default masks detect every overlap of 13 words in 16, 11 in 13 or 9 in 10.
    """

    masks: tuple[str, ...] = ("111111", "1111011", "111010101")
    window: int = 16
    max_substitutions: int = 3
    min_words: int = 8

    def __post_init__(self):
        if not self._sees_past(self.window, self.max_substitutions):
            raise ValueError(
                "these masks would miss overlaps with that many substitutions"
            )
        if not self._sees_past(self.min_words, 0):
            raise ValueError("no mask fits into min_words")

    def matches_needed(self, n_words: int) -> int:
        """Return how many of a window's ``n_words`` must match (all, if under ``min_words``)."""
        limit = min(self.max_substitutions, n_words - self.min_words)
        tolerated = [
            count for count in range(limit + 1) if self._sees_past(n_words, count)
        ]
        return n_words - max(tolerated) if tolerated else n_words

    def _sees_past(self, n_words: int, substitutions: int) -> bool:
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(n_words - len(mask) + 1)
        ]
        patterns = combinations([1 << i for i in range(n_words)], substitutions)
        return all(
            any(not sum(changed) & seed for seed in placements) for changed in patterns
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping alignment of a document and an item (``item_id``, ``text``).

    Each row has the document key, ``item_id``, the zero-based word offsets ``doc_start`` and
    ``item_start``, the ``length`` in words and the number of ``matches``. Words are runs of letters
    and digits, compared case-insensitively; punctuation and whitespace are ignored. In scripts
    without spaces, each character is a word. Texts are searched in full.

    Null and empty texts never match. Null ids are reported as null. Duplicate rows in either table
    produce one row, and an empty table produces none. Other columns are dropped.
    """
    item_seeds = _seeds_column(col("text"), rule, range(1, rule.min_words), None).alias(
        "seeded"
    )
    items = benchmark.select("item_id", "text").distinct().select("item_id", item_seeds)
    items = items.select(
        monotonically_increasing_id().alias("item_no"), "item_id", "seeded.*"
    )
    with temporarily(items.filter(F.size("words") > 0), "benchmark") as items:
        seed_index = items.select(
            "item_no", inline("seeds").alias("seed", "item_position")
        )
        short_items = items.select(F.size("words").alias("size")).filter(
            col("size") < rule.min_words
        )
        short_sizes = [size for (size,) in short_items.distinct().collect()]
        doc_seeds = _seeds_column(
            col("text"), rule, short_sizes, _build_bloom_filter(seed_index)
        )
        candidates = (
            with_pushdown_barrier(select_keyed_texts(docs), seeded=doc_seeds)
            .filter(F.size("seeded.seeds") > 0)
            .select(
                monotonically_increasing_id().alias("row_no"), *DOCUMENT_KEY, "seeded.*"
            )
        )
        with temporarily(candidates, "suspects") as candidates:
            shift = (col("position") - col("item_position")).cast("int").alias("shift")
            hits = candidates.select("row_no", inline("seeds")).join(seed_index, "seed")
            alignments = hits.select("row_no", "item_no", shift).distinct()
            aligned = alignments.join(
                items.select("item_no", "item_id", col("words").alias("item_words")),
                "item_no",
            ).join(candidates.drop("seeds"), "row_no")
            return materialize(_verify_alignments(aligned, rule).distinct(), "overlaps")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``most_matches`` per row."""
    findings = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("ids"),
            F.max("matches").alias("most"),
        )
    )
    findings = broadcast_if_small(
        materialize(findings, "findings"), 64 + 8 * F.size("ids")
    )
    flagged, decision_col = join_decisions(docs, findings)
    finding = col(decision_col)
    return flagged.select(
        "doc_id",
        finding.isNotNull().alias("contaminated"),
        coalesce(finding.ids, array()).alias("item_ids"),
        coalesce(finding.most, lit(0)).alias("most_matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows matched by :func:`find_overlaps`, preserving all columns."""
    keys = find_overlaps(docs, benchmark, rule).select(*DOCUMENT_KEY).distinct()
    flagged, decision_col = join_decisions(
        docs, broadcast_if_small(materialize(keys, "contaminated"))
    )
    return flagged.filter(isnull(decision_col)).drop(decision_col)


def _seeds_column(
    text: Column,
    rule: OverlapRule,
    short_sizes: Iterable[int],
    seed_filter: np.ndarray | None,
) -> Column:
    exact_masks = tuple(
        "1" * size for size in short_sizes if "1" * size not in rule.masks
    )
    extract = partial(
        _extract_seeds, masks=rule.masks, whole=exact_masks, seed_filter=seed_filter
    )
    return map_texts(extract, text, _SEEDS_SCHEMA)


def _extract_seeds(
    texts: pa.Array,
    masks: tuple[str, ...],
    whole: tuple[str, ...],
    seed_filter: np.ndarray | None,
) -> pa.Array:
    """Return each text's seeds that pass the Bloom filter, plus its word hashes if any pass.

    Benchmark items have no filter, and use a mask from ``whole`` only if it covers all their words.
    """
    words = segmented_words(texts)
    hashes = words.hashes()
    text_indices = row_indices(words.offsets)
    seeds_per_mask = []
    for mask, seeds in _masked_hashes(hashes, (*masks, *whole)):
        positions = (
            np.arange(len(seeds))
            if seed_filter is None
            else _probe_bloom_filter(seeds, seed_filter)
        )
        positions = positions[
            text_indices[positions] == text_indices[positions + len(mask) - 1]
        ]
        if seed_filter is None and mask in whole:
            positions = positions[
                np.diff(words.offsets)[text_indices[positions]] == len(mask)
            ]
        seeds_per_mask.append((positions, seeds[positions].view(np.int64)))
    positions, seeds = map(np.concatenate, zip(*seeds_per_mask))
    order = np.argsort(positions, kind="stable")
    positions, seeds = positions[order], seeds[order]
    seed_offsets = np.searchsorted(positions, words.offsets)
    has_seeds = np.diff(seed_offsets) > 0
    return to_struct_array(
        words=to_list_array(
            hashes[has_seeds[text_indices]].astype(np.int32),
            lengths_to_offsets(np.diff(words.offsets) * has_seeds),
        ),
        seeds=to_list_array(
            to_struct_array(
                seed=seeds, position=positions - words.offsets[text_indices[positions]]
            ),
            seed_offsets,
        ),
    )


def _masked_hashes(
    hashes: np.ndarray, masks: tuple[str, ...]
) -> Iterator[tuple[str, np.ndarray]]:
    for mask in masks:
        seeds = np.full(
            max(len(hashes) - len(mask) + 1, 0), int(mask, 2) % 2**64, np.uint64
        )
        for offset, mask_bit in enumerate(mask):
            if mask_bit == "1":
                seeds += hashes[offset : offset + len(seeds)]
                seeds *= _HASH_MULTIPLIER
        yield mask, seeds


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter over ``seed``, as bytes. Spark aggregates its bits in 64-bit blocks."""
    n_bits = min(MAX_FILTER_BITS, 256 << seed_index.count().bit_length())
    probes = [shiftrightunsigned("seed", shift) % n_bits for shift in _FILTER_SHIFTS]
    blocks = (
        seed_index.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return bits.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    for shift in _FILTER_SHIFTS:
        bit = (seeds >> np.uint64(shift)).astype(np.int32) & (8 * len(seed_filter) - 1)
        hits = np.flatnonzero((seed_filter[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
        positions, seeds = positions[hits], seeds[hits]
    return positions


def _verify_alignments(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the alignments that have enough matching words within one window."""
    thresholds = long_array(
        [rule.matches_needed(length) for length in range(rule.window + 1)]
    )
    min_matches = get(thresholds, least(F.size("item_words"), lit(rule.window))).cast(
        "int"
    )
    match_positions = transform(
        "item_words",
        lambda word, pos: when(word == get("words", pos + col("shift")), pos),
    )
    compared = with_pushdown_barrier(
        aligned, agreeing=array_compact(match_positions), reach=min_matches - 1
    )
    # A match starts an overlap if the last required match falls within the same window.
    overlap_starts = transform(
        "agreeing",
        lambda pos, rank: when(
            get("agreeing", rank + col("reach")) - pos < rule.window, rank
        ),
    )
    verified = with_pushdown_barrier(
        compared, opening=array_compact(overlap_starts)
    ).filter(F.size("opening") > 0)
    first_rank = array_min("opening")
    last_rank = array_max("opening") + col("reach")
    start = get("agreeing", first_rank)
    return verified.select(
        *DOCUMENT_KEY,
        "item_id",
        (start + col("shift")).alias("doc_start"),
        start.alias("item_start"),
        (get("agreeing", last_rank) - start + 1).alias("length"),
        (last_rank - first_rank + 1).alias("matches"),
    )
