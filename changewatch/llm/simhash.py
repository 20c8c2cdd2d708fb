"""Near-duplicate document detection using SimHash and a grid-based range join.

Each fingerprint is split into segments whose popcounts form a grid coordinate. Flipping one bit
moves the point by one step, so the Manhattan distance between two points is a lower bound on their
Hamming distance. Each point is replicated to all cells within half the maximum distance, so points
in range share a cell and the range join becomes an equi-join. Candidate pairs are then filtered by
exact Hamming distance.

Fingerprints are deduplicated before the join, so exact duplicates do not increase its size.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    shiftleft,
    struct,
)

from changewatch.llm.batches import (
    map_texts,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
)
from changewatch.llm.frames import (
    DOCUMENT_KEY,
    join_decisions,
    broadcast_if_small,
    document_sort_key,
    assign_group_representatives,
    select_keyed_texts,
)
from changewatch.llm.words import Words, hash_texts, lowered_words, majority_bits
from changewatch.operators.components import connected_components
from changewatch.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size, Hamming distance threshold and grid settings for near-duplicate search.

    ``segments`` affects only performance. With 32 segments and a distance of 2, each point is
    replicated to about 49 cells, and one in 40 billion pairs of unrelated fingerprints collides.
    With 16, it is 33 cells and one in 3 million. Replication grows steeply with the distance, so
    use fewer segments for distances above 2.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32

    def __post_init__(self):
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle; null or wordless texts return 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. There is one output
    row per input row, including duplicates, fingerprinted on the full text. Null and empty texts
    share fingerprint 0. Rows with a null id still connect other rows; a component with only null
    ids has a null ``component_id``. Other columns are dropped. Empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, config)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last and ties broken by text hash. Rows
    with the same id and text are deduplicated.
    """
    is_representative = (col("first") == document_sort_key()).alias("stays")
    key_counts = (
        _assign_duplicate_groups(docs, config)
        .groupBy(*DOCUMENT_KEY, is_representative)
        .count()
    )
    decisions = materialize(
        key_counts.filter("NOT stays OR count > 1"), "near-duplicates"
    )
    joined, decision_col = join_decisions(docs, broadcast_if_small(decisions, 64))
    deduplicated = joined.filter(isnull(decision_col))
    if not decisions.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(decision_col).stays).dropDuplicates([decision_col])
        )
    return deduplicated.drop(decision_col)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``fingerprint`` pairs (``low < high``) within the maximum Hamming distance."""
    width = 64 // config.segments
    points = fingerprints.select("fingerprint").distinct()
    points = points.withColumn("cell", _segment_counts(col("fingerprint"), width))
    radius = config.max_distance // 2
    low = _expand_to_neighbour_cells(points, radius, width).toDF("low", "cell")
    high = _expand_to_neighbour_cells(points, config.max_distance - radius, width).toDF(
        "high", "cell"
    )
    distance = bit_count(col("low").bitwiseXOR(col("high")))
    in_range = (col("low") < col("high")) & (distance <= config.max_distance)
    # Force a sort-merge join: Spark's size estimates ignore the replication, so it would broadcast.
    return (
        low.join(high.hint("merge"), "cell")
        .filter(in_range)
        .select("low", "high")
        .distinct()
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = lowered_words(texts)
    n_words = np.diff(words.offsets)
    text_offsets = lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    text_indices = row_indices(text_offsets)
    first_word = words.offsets[text_indices] + positions_in_row(text_offsets)
    lengths = np.minimum(n_words, shingle_words)[text_indices]
    shingle_offsets = lengths_to_offsets(lengths)
    shingle_values = words.values.take(
        np.repeat(first_word, lengths) + positions_in_row(shingle_offsets)
    )
    hashes = hash_texts(Words(shingle_values, shingle_offsets).joined())
    return pa.array(majority_bits(hashes, text_offsets).view(np.int64))


def _assign_duplicate_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key and fingerprint, with its group representative's key as ``first``."""
    fingerprint_col = fingerprint(col("text"), config.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        select_keyed_texts(docs).select(*DOCUMENT_KEY, fingerprint_col), "fingerprints"
    )
    roots = connected_components(find_near_duplicate_pairs(fingerprints, config)).toDF(
        "fingerprint", "root"
    )
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(document_sort_key()).alias("first"), F.count("*").alias("n_rows"))
        .join(roots, "fingerprint", "left")
        .filter("n_rows > 1 OR root IS NOT NULL")
    )
    labelled = fingerprints.join(
        assign_group_representatives(duplicates, "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("first", coalesce("first", document_sort_key()))


def _segment_counts(value: Column, width: int) -> Column:
    """Compute a fingerprint's grid coordinate as per-segment popcounts packed into a long."""
    counts = [
        shiftleft(
            bit_count(_extract_segment(value, lit(shift), width)).cast("long"), shift
        )
        for shift in range(0, 64, width)
    ]
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _extract_segment(value: Column, shift: Column, width: int) -> Column:
    return call_function("shiftrightunsigned", value, shift).bitwiseAND(2**width - 1)


def _expand_to_neighbour_cells(points: DataFrame, radius: int, width: int) -> DataFrame:
    """Replicate each fingerprint to every cell within Manhattan distance ``radius``."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, width) for step in (-1, 1)),
    ]
    exploded_moves = inline(
        array(
            *[
                struct(lit(shift).alias("shift"), lit(step).alias("step"))
                for shift, step in moves
            ]
        )
    )
    count = _extract_segment(col("cell"), col("shift"), width)
    new_count = count + col("step")
    xor_mask = call_function("shiftleft", count.bitwiseXOR(new_count), col("shift"))
    for iteration in range(radius):
        points = (
            points.select("fingerprint", "cell", exploded_moves)
            .filter(new_count.between(0, width))
            .select("fingerprint", col("cell").bitwiseXOR(xor_mask).alias("cell"))
        )
        if iteration:
            points = points.distinct()
    return points
