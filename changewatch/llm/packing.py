"""Pack documents into fixed-length training sequences in ID order.

Document tokens are concatenated into one stream. Dynamic programming chooses the cut points that
minimize padding plus penalties: cuts between documents are free, cuts between sentences have a
small penalty and cuts within a sentence a large one. A monotonic queue evaluates each step of the
recurrence in amortized constant time.

The corpus is range-partitioned into runs of consecutive IDs, which are packed in parallel after a
single shuffle. Each task reads its runs in blocks and packs each block optimally. Runs and blocks
depend only on the data, so the output is deterministic across clusters and task retries.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, inline, lit, pmod, when, xxhash64

from changewatch.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    subdivide_offsets,
    use_small_batches,
)
from changewatch.llm.frames import select_keyed_texts, long_array
from changewatch.llm.sharding import record_size
from changewatch.llm.tokens import ID_TYPE, Encoder, Tokens

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""

# Caps the number of run boundaries collected to the driver. Past this limit, runs grow longer.
MAX_RUNS = 2**18
RUNS_PER_TASK = 8

_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    A sentence may be split every ``split_step`` tokens. Each block ends with one partially filled
    sequence, which is about one sequence in 600 at the default sizes.
    """

    end_id: int
    length: int = 4096
    pad_id: int = 0
    sentence_penalty: int = 16
    split_penalty: int = 128
    split_step: int = 64
    run_bytes: int = 16 * 2**20
    block_bytes: int = 8 * 2**20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig
) -> DataFrame:
    """Return one row per packed sequence, with its padded ``token_ids`` and document ``pieces``.

    ``token_ids`` holds ``packing.length`` little-endian uint32 IDs, of which ``n_tokens`` are not
    padding. Every document is followed by ``end_id``, and every token belongs to exactly one piece.
    ``sequence_id`` increases with document ID and has gaps between runs.

    A null or empty text produces only ``end_id``; a long text spans as many sequences as needed.
    Null IDs sort first. Rows sharing an ID, including exact duplicates, are all packed, ordered by
    text hash. An empty input returns no sequences. Other columns are dropped.
    """
    texts = select_keyed_texts(docs).withColumn("size", record_size())
    run_boundaries = _sample_run_boundaries(texts, packing.run_bytes)
    n_runs = len(run_boundaries) + 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_runs, max(parallelism, n_runs // RUNS_PER_TASK))
    use_small_batches(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return (
        texts.withColumn("run", _count_at_most(run_boundaries, col("doc_id")))
        .repartitionById(n_partitions, (col("run") * n_partitions / n_runs).cast("int"))
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            partial(_pack_runs, definition=definition, packing=packing), SEQUENCE_SCHEMA
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its sequence ID and its slice of ``token_ids``."""
    first_byte = (col("offset") * ID_TYPE.itemsize + 1).cast("int")
    n_bytes = (col("length") * ID_TYPE.itemsize).cast("int")
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", col("token_ids").substr(first_byte, n_bytes))


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending ``positions``, including the first and last.

    A window from ``i`` to ``j`` costs ``length - (positions[j] - positions[i]) + penalties[j]``.
    The best start for ``j`` is therefore the one within ``length`` that minimizes cumulative cost
    plus position. The queue holds the starts that can still be optimal, and ties go to the later
    start. Adjacent positions must be at most ``length`` apart.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _sample_run_boundaries(texts: DataFrame, run_bytes: int) -> list[int]:
    """Sample IDs by hash, weighted by size, so that they are ``run_bytes`` apart on average."""
    draw = pmod(xxhash64("doc_id"), lit(run_bytes)) / col("size")
    sampled = texts.select("doc_id", draw.alias("draw")).filter(
        "draw < 1 AND doc_id IS NOT NULL"
    )
    return sorted(
        {row.doc_id for row in sampled.orderBy("draw", "doc_id").take(MAX_RUNS - 1)}
    )


def _count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements that are at most ``value`` using binary search. Return 0 for null."""
    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        pivot = get(long_array(sorted_values), (count + step - 1).cast("int"))
        return when(pivot <= value, count + step).otherwise(count)

    return aggregate(long_array(steps), lit(0).cast("long"), advance)


def _pack_runs(
    batches: Iterator[pa.RecordBatch], definition: str, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    blocks = _iter_blocks(batches, packing.block_bytes)
    for run_id, run_blocks in groupby(blocks, lambda block: block["run"][0].as_py()):
        next_id = run_id << 32
        for block in run_blocks:
            for sequences in _pack_block(block, encoder, next_id, packing):
                next_id += len(sequences)
                yield sequences


def _pack_block(
    block: pa.RecordBatch, encoder: Encoder, first_id: int, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    tokens = _append_end_ids(encoder.encode(block["text"]), packing.end_id)
    cuts = _compute_cuts(tokens, packing)
    batch_size = _TOKENS_PER_BATCH // packing.length + 1
    for start in range(0, len(cuts) - 1, batch_size):
        batch_cuts = cuts[start : start + batch_size + 1]
        yield _build_sequence_batch(
            block["doc_id"], tokens, batch_cuts, first_id + start, packing
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into blocks that end at a run boundary or on reaching ``block_bytes``."""
    buffer, buffered_bytes, current_run = [], 0, None
    for batch in batches:
        start = 0
        for i, (run, size) in enumerate(
            zip(batch["run"].to_pylist(), batch["size"].to_pylist())
        ):
            if buffered_bytes and (run != current_run or buffered_bytes >= block_bytes):
                block = pa.concat_batches([*buffer, batch[start:i]])
                buffer, buffered_bytes, start = [], 0, i
                yield block
            buffered_bytes = buffered_bytes + size
            current_run = run
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _append_end_ids(tokens: Tokens, end_id: int) -> Tokens:
    interior_ends = np.setdiff1d(tokens.sentence_ends, tokens.offsets)
    return Tokens(
        np.insert(tokens.ids, tokens.offsets[1:], end_id),
        tokens.offsets + np.arange(len(tokens.offsets)),
        interior_ends + np.searchsorted(tokens.offsets, interior_ends) - 1,
    )


def _compute_cuts(tokens: Tokens, packing: PackingConfig) -> np.ndarray:
    boundaries = np.union1d(tokens.offsets, tokens.sentence_ends)
    positions = subdivide_offsets(boundaries, min(packing.split_step, packing.length))
    penalties = np.full(len(positions), packing.split_penalty)
    penalties[np.searchsorted(positions, tokens.sentence_ends)] = (
        packing.sentence_penalty
    )
    penalties[np.searchsorted(positions, tokens.offsets)] = 0
    return np.array(choose_cuts(positions.tolist(), penalties.tolist(), packing.length))


def _build_sequence_batch(
    doc_ids: pa.Array,
    tokens: Tokens,
    cuts: np.ndarray,
    first_id: int,
    packing: PackingConfig,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(cuts, tokens.offsets.clip(cuts[0], cuts[-1]))
    piece_starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(tokens.offsets, piece_starts, "right") - 1
    pieces = to_struct_array(
        doc_id=doc_ids.take(doc_indices),
        start=piece_starts - tokens.offsets[doc_indices],
        length=np.diff(piece_offsets),
        doc_tokens=np.diff(tokens.offsets)[doc_indices],
        offset=piece_starts - cuts[np.searchsorted(cuts, piece_starts, "right") - 1],
    )
    n_tokens = np.diff(cuts)
    padded = np.full((len(n_tokens), packing.length), packing.pad_id, ID_TYPE)
    padded[np.arange(packing.length) < n_tokens[:, None]] = tokens.ids[
        cuts[0] : cuts[-1]
    ]
    return pa.RecordBatch.from_pydict(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "token_ids": to_binary_array(padded, np.arange(len(cuts)) * packing.length),
            "pieces": to_list_array(pieces, np.searchsorted(piece_offsets, cuts)),
        }
    )
