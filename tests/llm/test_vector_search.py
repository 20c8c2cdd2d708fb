import math

import numpy as np
import pytest

from changewatch.llm import queries
from changewatch.llm.vector_search import ColumnarBlock, top_k_inner_products
from tests.builders import rows
from tests.comparison import assert_matches_sql, get_sample_dir
from tests.llm.corpus import make_documents_df


def make_vectors_df(spark, records, element_type="long"):
    return make_documents_df(
        spark, records, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_search(query_vectors, candidates, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-math.sumprod(query, vector), n)
            for n, vector in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 100, 2**29])
def test_blockwise_search_matches_brute_force(spark, as_if_large, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (300, 10))
    matrix[::3] = matrix[0]
    candidates = list(enumerate(matrix.tolist()))
    result_df = top_k_inner_products(
        make_vectors_df(spark, candidates[::10]),
        make_vectors_df(spark, candidates),
        k=4,
        dimensions_per_step=3,
        queries_per_block=12,
        candidates_per_block=80,
    )
    assert rows(result_df) == brute_force_search(candidates[::10], candidates, 4)


def test_bounds_prune_most_candidates_but_keep_top_k():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5000, 64)) * rng.permutation(0.9 ** np.arange(64))
    block = ColumnarBlock(matrix, 16)
    for query in matrix[:20]:
        indices, scores = block.survivors(query, 5)
        assert (
            set(np.argsort(matrix @ query)[-5:]) <= set(indices) and len(indices) < 50
        )
        assert scores == pytest.approx(matrix[indices] @ query)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid = [
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [math.nan]),
        (8, [math.inf]),
    ]
    valid = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (2, [7.0])]
    valid += [(3, []), (4, [1.0, 1.0, 5.0])]
    df = make_vectors_df(spark, invalid + valid, "float")
    query_df = df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    result_df = top_k_inner_products(query_df, df, k=5, candidates_per_block=2)
    assert rows(result_df) == [(1, 1, 4, 3.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0)]
    assert rows(top_k_inner_products(query_df, df, k=1, skip_own_id=False)) == [
        (1, 1, 1, 5.0)
    ]


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    vectors = [(1, [2**40, 1]), *((n, [2**20, n]) for n in range(2, 9))]
    df = make_vectors_df(spark, vectors)
    result_df = top_k_inner_products(df, df, k=2, dimensions_per_step=1)
    assert rows(result_df) == brute_force_search(vectors, vectors, 2)
    with pytest.raises(Exception, match="OverflowError"):
        top_k_inner_products(df, df, k=1, skip_own_id=False).collect()


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for query_df, candidate_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(query_df, candidate_df, k=3).collect() == []


def test_nearest_vectors_matches_sql_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    result_df = queries.nearest_vectors(spark, data_dir)
    assert assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, data_dir) == 200
