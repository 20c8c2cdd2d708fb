"""Exact top-k inner product search using branch and bound on a columnar layout.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
pair of blocks at a time. Candidates are stored as one array per dimension, and scores are
accumulated a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions contribute at
most the product of the two remaining norms. Candidates whose upper bound is below the k-th best
score are pruned, and the per-block results are then merged. Nothing is broadcast or collected.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# Bounds are widened by this fraction of the maximum possible score to tolerate rounding error.
_SLACK = 1e-9


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    dimensions_per_step: int = 16,
    queries_per_block: int = 2048,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are dropped. If both have integer
    embeddings, scores are exact longs, and a top score that overflows raises an error. Otherwise
    scores are doubles. Ties are broken by ascending ``vec_id``.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Duplicate ids
    resolve to the lexicographically smallest vector. Short and empty vectors are zero-padded. A
    query gets fewer than ``k`` rows if there are too few candidates; empty input returns no rows.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"
    query_block, all_query_blocks = _block_id_columns(queries, queries_per_block)
    candidate_block, all_candidate_blocks = _block_id_columns(
        candidates, candidates_per_block
    )
    replicated_queries = _select_valid_vectors(queries, numeric_type).select(
        "*", query_block.alias("query_block"), all_candidate_blocks.alias("block")
    )
    replicated_candidates = _select_valid_vectors(candidates, numeric_type).select(
        "*", all_query_blocks.alias("query_block"), candidate_block.alias("block")
    )
    search = partial(
        _search_block, k=k, skip_own_id=skip_own_id, step=dimensions_per_step
    )
    block_top_k = (
        replicated_queries.groupBy("query_block", "block")
        .cogroup(replicated_candidates.groupBy("query_block", "block"))
        .applyInArrow(
            lambda left, right: search(left, right),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class ColumnarBlock:
    """A block of vectors in columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, vectors: np.ndarray, step: int):
        self.order = np.argsort(
            -np.square(vectors.astype(float)).sum(axis=0), kind="stable"
        )
        self.values = np.ascontiguousarray(vectors.T[self.order])
        self.steps = [
            slice(start, start + step) for start in range(0, len(self.order), step)
        ]
        self.norms = _remaining_norms(self.values, self.steps)

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the unpruned vectors, a superset of the top k."""
        query = query[self.order]
        query_norms = _remaining_norms(query, self.steps)
        tolerance = _SLACK * query_norms[0] * self.norms[0].max()
        indices = np.arange(self.values.shape[1])
        scores = np.zeros(len(indices), query.dtype)
        remaining = self.values
        norms = self.norms
        threshold = -np.inf
        for next_step, dimensions in enumerate(self.steps, start=1):
            query_slice = query[dimensions]
            scores += query_slice @ remaining[: len(query_slice)]
            remaining = remaining[len(query_slice) :]
            if len(indices) <= k:
                continue
            # The lowest full score among the current top k is a lower bound on the k-th best score.
            top_k = np.argpartition(scores, -k)[-k:]
            threshold = max(
                threshold,
                (scores[top_k] + query[dimensions.stop :] @ remaining[:, top_k]).min(),
            )
            unpruned = np.flatnonzero(
                scores + query_norms[next_step] * norms[next_step]
                >= threshold - tolerance
            )
            # Compaction copies the columns, so it is only worthwhile if at least half are pruned.
            if 2 * len(unpruned) <= len(indices):
                indices = indices[unpruned]
                scores = scores[unpruned]
                remaining = remaining[:, unpruned]
                norms = norms[:, unpruned]
        return indices, scores


def _remaining_norms(values: np.ndarray, steps: list[slice]) -> np.ndarray:
    """Return the L2 norm of the dimensions from each step onward, followed by a final zero."""
    squared_norms = [
        np.square(values[dimensions].astype(float)).sum(axis=0) for dimensions in steps
    ]
    squared_norms.append(np.zeros(values.shape[1:]))
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    return valid_df.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(f"array<{numeric_type}>").alias("vector"),
    )


def _block_id_columns(df: DataFrame, rows_per_block: int) -> tuple[Column, Column]:
    """Return a row's block id and a generator expression that explodes to all block ids."""
    n_blocks = max(1, math.ceil(df.count() / rows_per_block))
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    return block_id, explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool, step: int
) -> pa.Table:
    lengths = [
        pc.max(pc.list_value_length(table["vector"])) for table in (queries, candidates)
    ]
    width = max(length.as_py() or 1 for length in lengths)
    (query_ids, query_matrix), (ids, candidate_matrix) = _to_matrix(
        queries, width
    ), _to_matrix(candidates, width)
    score_dtype = query_matrix.dtype
    compute_dtype = _select_score_dtype(query_matrix, candidate_matrix)
    block = ColumnarBlock(candidate_matrix.astype(compute_dtype), step)
    results = [(ids[:0], ids[:0], np.zeros(0, score_dtype))]
    for query_id, query in (
        zip(query_ids, query_matrix.astype(compute_dtype)) if len(ids) else ()
    ):
        indices, scores = block.survivors(query, k + skip_own_id)
        top_k = np.argsort(-scores, kind="stable")[: k + skip_own_id]
        if skip_own_id:
            top_k = top_k[ids[indices[top_k]] != query_id][:k]
        scores = scores[top_k].astype(score_dtype)
        results.append((np.full(len(top_k), query_id), ids[indices[top_k]], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each id's smallest vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    components = pc.list_flatten(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), width), components.dtype)
    vectors[np.arange(width) < lengths[:, None]] = components
    sort_order = np.lexsort(vectors.T[::-1])
    ids, first_indices = np.unique(
        table["id"].to_numpy()[sort_order], return_index=True
    )
    return ids, vectors[sort_order[first_indices]]


def _select_score_dtype(query_matrix: np.ndarray, candidate_matrix: np.ndarray) -> type:
    """Choose the fastest dtype that computes integer scores without rounding or overflow."""
    max_score = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0)
        for matrix in (query_matrix, candidate_matrix)
    )
    if query_matrix.dtype.kind == "f" or max_score < 2**52:
        return np.float64
    return np.int64 if max_score < 2**62 else object
