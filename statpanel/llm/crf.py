"""Linear-chain conditional random fields in numpy.

Sequences of different length are handled together: they are sorted by length,
and each step along the chain works on all sequences that reach it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chains:
    """Layout of sequences that lie one after the other in an array of items."""

    order: np.ndarray  # sequence numbers, longest first
    first: np.ndarray  # first item of each sequence, in that order
    active: np.ndarray  # number of sequences that have a step t

    @classmethod
    def of(cls, offsets: np.ndarray) -> Chains:
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        return cls(order, offsets[:-1][order], np.searchsorted(-lengths[order], -np.arange(longest), side="left"))


def marginals(scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each item's label probabilities, and the expected number of each transition."""
    chains, labels = Chains.of(offsets), scores.shape[1]
    local = scores - scores.max(axis=1, keepdims=True)
    np.exp(local, out=local)
    move = np.exp(transitions - transitions.max())
    forward, expected = np.empty_like(local), np.zeros((labels, labels))
    for t, n in enumerate(chains.active):
        at = chains.first[:n] + t
        now = local[at] if t == 0 else (forward[at - 1] @ move) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    # Going back, a step's forward values are read once and then make room for its result.
    result, backward = forward, np.ones((len(chains.first), labels))
    for t in range(len(chains.active) - 1, 0, -1):
        n = chains.active[t]
        at = chains.first[:n] + t
        ahead = local[at] * backward[:n]
        ahead /= ahead.sum(axis=1, keepdims=True)
        back = ahead @ move.T
        both = forward[at - 1] * back
        total = both.sum(axis=1, keepdims=True)
        expected += ((forward[at - 1] / total).T @ ahead) * move
        result[at - 1] = both / total
        backward[:n] = back
    return result, expected


def best_labels(scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Viterbi: the labels of each sequence's most probable path; ties go to the smaller label."""
    chains = Chains.of(offsets)
    best, came = scores.copy(), np.zeros(scores.shape, dtype=np.int64)
    for t, n in enumerate(chains.active[1:], start=1):
        at = chains.first[:n] + t
        paths = best[at - 1][:, :, None] + transitions
        came[at] = paths.argmax(axis=1)
        best[at] += paths.max(axis=1)
    labels = best.argmax(axis=1)
    for t in range(len(chains.active) - 1, 0, -1):
        at = chains.first[: chains.active[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


def train(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, n_features: int, n_labels: int,
    epochs: int = 8, sequences_at_once: int = 256, rate: float = 0.3, shrink: float = 1e-5, seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by adaptive gradient steps on the chain likelihood.

    Row i of ``features`` holds the numbers of item i's features; number 0 is
    padding and keeps weight 0. Returns (features x labels) and (labels x labels).
    """
    rng = np.random.default_rng(seed)
    weights, transitions = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    squares, moved = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(offsets) - 1)
        for k in range(0, len(order), sequences_at_once):
            part = order[k : k + sequences_at_once]
            items = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in part])
            ends = np.cumsum([0, *(offsets[i + 1] - offsets[i] for i in part)])
            if not len(items):
                continue
            used, truth = features[items], labels[items]
            chance, expected = marginals(weights[used].sum(axis=1), transitions, ends)
            chance[np.arange(len(items)), truth] -= 1
            touched, inverse = np.unique(used, return_inverse=True)
            inverse = inverse.reshape(used.shape)
            slope = np.stack(
                [np.bincount(inverse.ravel(), np.repeat(chance[:, c], used.shape[1])) for c in range(n_labels)], axis=1
            )
            slope = slope / len(items) + shrink * weights[touched]
            squares[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(squares[touched])
            weights[0] = 0
            inner = np.ones(len(items), dtype=bool)
            inner[ends[:-1][np.diff(ends) > 0]] = False
            at = np.flatnonzero(inner)
            np.subtract.at(expected, (truth[at - 1], truth[at]), 1)
            expected = expected / len(items) + shrink * transitions
            moved += expected**2
            transitions -= rate * expected / np.sqrt(moved)
    return weights, transitions
