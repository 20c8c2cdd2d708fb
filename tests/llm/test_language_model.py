import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from changewatch.llm import hmm, queries
from changewatch.llm.batches import lengths_to_offsets
from changewatch.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tests.builders import rows
from tests.comparison import get_sample_dir
from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
RAGGED_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    list(map(len, SEQUENCES))
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    initial, *transition = rng.dirichlet(np.ones(3), 4)
    return hmm.Tables(initial, np.array(transition), rng.dirichlet(np.ones(4), 3).T)


def compute_path_probabilities(model, sequence):
    """Return the joint probability of the sequence and each possible hidden state path."""
    return {
        states: model.initial[states[0]]
        * math.prod(model.transition[step] for step in pairwise(states))
        * math.prod(model.emission[sequence, states])
        for states in product(range(3), repeat=len(sequence))
    }


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(model, *RAGGED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior(model):
    expected = hmm.Tables(*map(np.zeros_like, model))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(model, sequence)
        for states, prob in path_probs.items():
            posterior = prob / sum(path_probs.values())
            expected.initial[states[0]] += posterior
            np.add.at(expected.transition, (states[:-1], states[1:]), posterior)
            np.add.at(expected.emission, (sequence, states), posterior)
    assert hmm.expected_counts(model, *RAGGED_SEQUENCES).stacked() == pytest.approx(
        expected.stacked()
    )


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark,
):
    data_dir = get_sample_dir("sf0.01")
    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts
        if doc_id not in held_out_ids
        for token in reference_tokenize(text)
    )
    total = counts.total()
    scores = sorted(queries.language_model_scores(spark, data_dir).collect())
    for (doc_id, text), row in zip(texts, scores, strict=True):
        token_freqs = [counts[token] for token in reference_tokenize(text)]
        assert row[:5] == (
            doc_id,
            doc_id in held_out_ids,
            len(token_freqs),
            np.count_nonzero(token_freqs),
            total,
        )
        expected = np.log10(
            (np.array(token_freqs) + 1) / (total + len(counts) + 1)
        ).sum()
        assert row.base_score == pytest.approx(expected, rel=1e-10)
    held_out_rows = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.25 * sum(row.n_tokens for row in held_out_rows)


def test_scores_are_independent_of_lexicon_size_and_partitioning(spark, as_if_large):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 60, "en" if n % 2 else "de")) for n in range(120)]
    )
    config = TrainingConfig(n_states=2, passes=2, symbol_words=10)
    models = [
        train_language_model(docs_df.filter("doc_id < 100"), config),
        train_language_model(
            docs_df.filter("doc_id < 100").repartition(5),
            replace(config, lexicon_words=20),
        ),
    ]
    baseline_scores, variant_scores = (
        np.array(rows(score_texts(docs_df, model))) for model in models
    )
    assert baseline_scores == pytest.approx(variant_scores, rel=1e-6)


def test_total_probability_of_single_word_texts_is_bounded(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 1)) for n in range(20_000)]
    )
    model = train_language_model(
        docs_df, TrainingConfig(n_states=1, passes=1, symbol_words=50)
    )
    words_df = model.word_counts.selectExpr("word AS text")
    total_prob = sum(
        10**score
        for (score,) in rows(score_texts(words_df, model, keep=["text"]), "score")
    )
    # With one hidden state, P(any word) and P(end of text) are each about 0.5.
    assert 0.24 < total_prob < 0.25


def test_scores_each_edge_case_row_without_truncation(spark):
    records = make_edge_case_records(30_000)
    docs_df = make_documents_df(spark, records)
    scores = score_texts(
        docs_df, train_language_model(docs_df, TrainingConfig(passes=1))
    ).collect()
    expected = Counter(
        (doc_id, len(reference_tokenize(text)), len(reference_tokenize(text)))
        for doc_id, text in records
    )
    assert Counter(row[:3] for row in scores) == expected
    assert all(-6 * row.n_tokens < row.score < 0 for row in scores)


def test_empty_input_produces_uniform_model_and_no_scores(spark):
    model = train_language_model(make_documents_df(spark, []), TrainingConfig(passes=1))
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    (row,) = score_texts(make_documents_df(spark, [(1, "new word")]), model).collect()
    assert row == pytest.approx((1, 3, 0, 0, -3 * math.log10(len(model.masses))))
