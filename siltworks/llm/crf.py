"""A linear-chain conditional random field (CRF), vectorised over batches of sequences.

See Lafferty et al., "Conditional Random Fields" (2001). The tokens of a batch are packed in time-major order, longest
sequence first, so that each step of a recurrence is a single NumPy operation on a slice.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from siltworks.llm.characters import offsets_to_group_ids
from siltworks.llm.descent import Adam

_UNSEEN_FEATURE_WEIGHT = 1.0
# Well above the float32 rounding error accumulated when summing a token's score.
_ROUNDING_MARGIN = 0.01


class SequenceBatch:
    """Packed batch layout. ``order`` lists token indices in packed order, and ``steps`` has one slice per time step."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        sequence_ids = offsets_to_group_ids(offsets)
        position = np.arange(len(sequence_ids)) - offsets[sequence_ids]
        step_offsets = np.append(0, np.cumsum(np.bincount(position)))
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.order = np.empty(len(sequence_ids), np.int64)
        self.order[step_offsets[position] + rank[sequence_ids]] = np.arange(
            len(sequence_ids)
        )
        self.steps = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]

    def neighbours(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) token slices for each time step after the first."""
        return [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]


class Crf(NamedTuple):
    """A CRF with emission weights ``weights[feature, tag]`` and transition scores ``transitions[tag, next tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (tags, tokens). ``features`` has one row per feature template."""
        scores = np.zeros((features.shape[1], len(self.transitions)), np.float32)
        for template in features:
            scores += self.weights.take(template, axis=0)
        return np.ascontiguousarray(scores.T)

    def viterbi(self, features: np.ndarray, sequences: SequenceBatch) -> np.ndarray:
        """Return each token's tag on the highest-scoring path of its sequence. Ties resolve to the lower tag."""
        scores = self.emissions(features[:, sequences.order])
        step_pairs = sequences.neighbours()
        for prev, curr in step_pairs:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            scores[:, curr] -= scores[0, curr].copy()
        tags = np.zeros(scores.shape[1], np.int64)
        for step, (prev, curr) in zip(
            sequences.steps[::-1], [(slice(0), slice(0)), *step_pairs[::-1]]
        ):
            scores[:, prev] += self.transitions[:, tags[curr]]
            tags[step] = scores[:, step].argmax(axis=0)
        unpacked_tags = np.empty_like(tags)
        unpacked_tags[sequences.order] = tags
        return unpacked_tags

    def leads(self) -> np.ndarray:
        """Return each feature's minimum weight margin of tag 0 over any other tag."""
        return self.weights[:, 0] - self.weights[:, 1:].max(axis=1, initial=-np.inf)

    def _greatest_pull(self) -> float:
        """Return an upper bound on how much transitions into and out of a token can favour another tag over tag 0."""
        incoming = (self.transitions - self.transitions[:, :1]).max(axis=0, initial=0)
        outgoing = (self.transitions - self.transitions[:1]).max(axis=1, initial=0)
        return (incoming + outgoing).max()

    def best_tags(
        self, features: np.ndarray, offsets: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Return the :meth:`viterbi` tags for the sequences delimited by ``offsets``, skipping unambiguous tokens.

        ``margins`` must come from this model's :meth:`leads`. If a token's margin for tag 0 exceeds the maximum
        transition gain, every optimal path assigns it tag 0. These fixed tokens split a sequence into independent
        segments, so the recurrence only needs as many steps as the longest segment.
        """
        ambiguous = (
            sum(margins.take(template) for template in features)
            <= self._greatest_pull() + _ROUNDING_MARGIN
        )
        # A segment needs a fixed token at each end. A second leading token makes rounding match the full sequence.
        indices = np.flatnonzero(
            ambiguous
            | np.roll(ambiguous, 1)
            | np.roll(ambiguous, -1)
            | np.roll(ambiguous, -2)
        )
        segment_starts = np.flatnonzero(
            (np.diff(indices, prepend=-1) > 1) | np.isin(indices, offsets)
        )
        tags = np.zeros(len(ambiguous), np.int64)
        tags[indices] = self.viterbi(
            features[:, indices], SequenceBatch(np.append(segment_starts, len(indices)))
        )
        return tags

    def expectations(
        self, packed_features: np.ndarray, sequences: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.emissions(packed_features).astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        transitions = np.zeros_like(exp_transitions)
        step_pairs = sequences.neighbours()
        for prev, curr in step_pairs:
            forward[:, curr] *= exp_transitions.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)
        for prev, curr in reversed(step_pairs):
            weighted_backward = exp_scores[:, curr] * backward[:, curr]
            message = exp_transitions @ weighted_backward
            normalizer = (forward[:, prev] * message).sum(axis=0)
            backward[:, prev] = message / normalizer
            transitions += (forward[:, prev] / normalizer) @ weighted_backward.T
        marginals = forward * backward
        return marginals / marginals.sum(axis=0), transitions * exp_transitions


def fit_crf(
    features: np.ndarray,
    sequences: SequenceBatch,
    tags: np.ndarray,
    shape: tuple[int, int],
    num_steps: int = 60,
    learning_rate: float = 0.2,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the likelihood of ``tags`` under a Gaussian prior.

    ``shape`` is (number of features, number of tags). Features not seen in training are biased towards tag 0, so that
    unfamiliar text is left untagged.
    """
    seen_ids, packed_features = np.unique(
        features[:, sequences.order], return_inverse=True
    )
    crf = Crf(
        np.zeros((len(seen_ids), shape[1]), np.float32),
        np.zeros((shape[1], shape[1]), np.float32),
    )
    targets = np.eye(shape[1])[:, tags[sequences.order]]
    observed_transitions = sum(
        targets[:, prev] @ targets[:, curr].T for prev, curr in sequences.neighbours()
    )
    optimiser = Adam(list(crf), learning_rate)
    for _ in range(num_steps if len(tags) else 0):
        probs, expected_transitions = crf.expectations(packed_features, sequences)
        grads = [
            sum(np.bincount(row, error, len(seen_ids)) for row in packed_features)
            for error in probs - targets
        ]
        optimiser.step(
            [
                np.transpose(grads) + l2 * crf.weights,
                expected_transitions - observed_transitions + l2 * crf.transitions,
            ]
        )
    weights = np.zeros(shape, np.float32)
    weights[:, 0] = _UNSEEN_FEATURE_WEIGHT
    weights[seen_ids] = crf.weights
    return Crf(weights, crf.transitions)
