"""Batched forward-backward algorithm for hidden Markov models.

Sequences are passed as a ragged array of symbols and must be non-empty. They are packed in
time-major order, longest first, so one matrix product advances all active sequences. Each step is
normalized to sum to one to avoid underflow; the product of the scale factors is the likelihood.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from changewatch.llm.batches import lengths_to_offsets, positions_in_row, row_sums


class Tables(NamedTuple):
    """Probabilities or expected counts, indexed by state, (state, next state), (symbol, state)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three tables into one matrix with a column per state."""
        return np.vstack(self)

    @classmethod
    def from_stacked(cls, matrix: np.ndarray) -> "Tables":
        """Split a matrix produced by :meth:`stacked` back into its tables."""
        n_states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : 1 + n_states], matrix[1 + n_states :])


def initialize_model(symbol_probs: np.ndarray, n_states: int, seed: int) -> Tables:
    """Create a model with sticky states whose emissions randomly perturb ``symbol_probs``.

    High self-transition probabilities let states learn a text's language and topic in a few updates.
    """
    emission = symbol_probs[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(symbol_probs), n_states)
    )
    transition = 0.99 * np.eye(n_states) + 0.01 / n_states
    return Tables(
        np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
    )


def reestimate(counts: Tables, symbol_probs: np.ndarray, smoothing: float) -> Tables:
    """Estimate a model from expected counts plus ``smoothing`` emission pseudocounts per state."""
    initial = counts.initial + 1
    transition = counts.transition + 0.1
    emission = counts.emission + smoothing * symbol_probs[:, None]
    return Tables(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def log10_likelihoods(
    model: Tables, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's log10 likelihood, marginalized over all state paths."""
    packed, steps, packed_indices = _to_time_major(symbols, offsets)
    _, scales = _forward(model, packed, steps)
    return row_sums(np.log10(scales)[packed_indices], offsets)


def expected_counts(model: Tables, symbols: np.ndarray, offsets: np.ndarray) -> Tables:
    """Compute the expected initial state, transition and emission counts (the E-step)."""
    packed, steps, _ = _to_time_major(symbols, offsets)
    posterior, scales = _forward(model, packed, steps)
    pair_sums = np.zeros_like(model.transition)
    backward_message = posterior[:0]
    for step in reversed(steps):
        forward = posterior[step]
        n_continuing = len(backward_message)
        pair_sums += forward[:n_continuing].T @ backward_message
        backward = backward_message @ model.transition.T
        forward[:n_continuing] *= backward
        backward_message = model.emission.take(packed[step], axis=0)
        backward_message /= scales[step, None]
        backward_message[:n_continuing] *= backward
    emission_counts = [
        np.bincount(packed, weights, len(model.emission)) for weights in posterior.T
    ]
    return Tables(
        posterior[steps[0]].sum(axis=0),
        pair_sums * model.transition,
        np.array(emission_counts).T,
    )


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Return the symbols in time-major order, a slice per step, and each symbol's new index."""
    lengths = np.diff(offsets)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_indices = step_offsets[positions_in_row(offsets)] + np.repeat(rank, lengths)
    packed = np.empty(len(symbols), np.intp)
    packed[packed_indices] = symbols
    return (
        packed,
        [slice(*bounds) for bounds in pairwise(step_offsets.tolist())],
        packed_indices,
    )


def _forward(
    model: Tables, packed: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's filtered state probabilities and its symbol's conditional probability."""
    forward = model.emission.take(packed, axis=0)
    scales = np.empty(len(packed))
    ones = np.ones_like(model.initial)
    prior = model.initial[None]
    for step in steps:
        current = forward[step]
        current *= prior[: len(current)]
        current /= np.dot(current, ones, out=scales[step])[:, None]
        prior = np.dot(current, model.transition)
    return forward, scales
