"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A segmentation splits a token sequence into typed entities of bounded length and single non-entity
tokens. Its score is the sum of each entity's span-level feature weights and the transition weights
between adjacent labels. Label 0 is ``OUTSIDE``. Outside tokens and outside-to-outside transitions
score 0, so text without candidates can be skipped.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
FEATURE_BITS = 17
LEARNING_RATE = 0.5


class Batch(NamedTuple):
    """A training batch of candidate segments from labelled sequences.

    ``features`` has shape (templates, segments). ``labels`` is ``OUTSIDE`` for segments that are
    not entities.
    """

    sequences: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class SegmentModel:
    """CRF parameters. ``weights`` has a column per entity label; ``transitions`` adds ``OUTSIDE``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return segment scores with shape (segments, entity labels)."""
        return sum(self.weights.take(row, axis=0) for row in features)

    def can_win(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of segments that outscore ``OUTSIDE`` for some pair of adjacent labels."""
        max_entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions[1:] - self.transitions[:1]).max(axis=1)
        return (scores + max_entry_gain + max_exit_gain > 0).any(axis=1)

    def best_entities(
        self, starts: np.ndarray, lengths: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, int]]:
        """Run Viterbi decoding and return the best path's (segment, label) pairs in order."""
        segments_by_start = defaultdict(list)
        for segment, start in enumerate(starts.tolist()):
            segments_by_start[start].append(segment)
        stops = (starts + lengths).tolist()
        n_labels = len(self.transitions)

        # Best score and path (a linked list of entities) for each boundary and preceding label.
        lattice = defaultdict(lambda: (np.full(n_labels, -np.inf), [None] * n_labels))
        outside_state = 0.0, None
        for boundary in sorted({*segments_by_start, *stops}):
            path_scores, paths = lattice[boundary]
            del lattice[boundary]
            path_scores[OUTSIDE], paths[OUTSIDE] = outside_state
            next_scores = path_scores[:, None] + self.transitions
            prev_labels = next_scores.argmax(axis=0)
            entry_scores = next_scores.max(axis=0)
            outside_state = entry_scores[OUTSIDE], paths[prev_labels[OUTSIDE]]
            for segment in segments_by_start.get(boundary, ()):
                best_scores, best_paths = lattice[stops[segment]]
                candidate_scores = entry_scores[1:] + scores[segment]
                for label in 1 + np.flatnonzero(candidate_scores > best_scores[1:]):
                    best_scores[label] = candidate_scores[label - 1]
                    best_paths[label] = (segment, int(label)), paths[prev_labels[label]]

        entities, path = [], outside_state[1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]


def fit_segment_model(
    batches: Sequence[Batch], n_entity_labels: int, epochs: int
) -> SegmentModel:
    """Maximise the conditional likelihood of the labelled segmentations with AdaGrad."""
    n_labels = n_entity_labels + 1
    weights = np.zeros((2**FEATURE_BITS, n_entity_labels), np.float32)
    model = SegmentModel(weights, np.zeros((n_labels, n_labels)))
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones((n_labels, n_labels))

    prepared = []
    for batch in (batch for batch in batches if len(batch.labels)):
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        prepared.append(
            (
                batch,
                feature_ids,
                inverse.astype(np.int32),
                _observed_transitions(batch, n_labels),
            )
        )
    for batch, feature_ids, inverse, observed in prepared * epochs:
        errors, expected = marginals(
            batch, model.scores(batch.features), model.transitions
        )
        errors -= np.eye(n_labels)[batch.labels, 1:]
        gradient = np.column_stack(
            [
                np.bincount(inverse.ravel(), np.tile(error, len(inverse)))
                for error in errors.T
            ]
        )
        weight_sq_grads[feature_ids] += gradient**2
        weights[feature_ids] -= (
            LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[feature_ids])
        )
        gradient = expected - observed
        gradient[OUTSIDE, OUTSIDE] = 0
        transition_sq_grads += gradient**2
        model.transitions[:] -= LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def marginals(
    batch: Batch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's entity label marginals and the expected transition counts.

    Runs forward-backward on all sequences at once. They are padded with outside tokens, which do
    not affect the result.
    """
    stops = batch.firsts + batch.lengths
    shape = stops.max() + 2, batch.sequences.max() + 1, len(transitions)
    potentials = np.exp(transitions)
    order = np.argsort(batch.firsts, kind="stable")
    segments_by_start = np.split(
        order, np.searchsorted(batch.firsts[order], range(1, shape[0] - 1))
    )

    # Log scores at each boundary: ``forward`` by preceding label, ``entry_scores`` by next label.
    forward = np.full(shape, -np.inf)
    entry_scores = np.zeros(shape)
    forward[0, :, OUTSIDE] = 0
    for pos, segments in enumerate(segments_by_start):
        entry_scores[pos] = _log_product(forward[pos], potentials)
        forward[pos + 1, :, OUTSIDE] = entry_scores[pos, :, OUTSIDE]
        indices = stops[segments], batch.sequences[segments], slice(1, None)
        path_scores = (
            entry_scores[pos, batch.sequences[segments], 1:] + scores[segments]
        )
        forward[indices] = np.logaddexp(forward[indices], path_scores)

    backward = np.zeros(shape)
    exit_scores = np.full(shape, -np.inf)
    for pos, segments in reversed(list(enumerate(segments_by_start))):
        exit_scores[pos, :, OUTSIDE] = backward[pos + 1, :, OUTSIDE]
        path_scores = (
            scores[segments] + backward[stops[segments], batch.sequences[segments], 1:]
        )
        np.logaddexp.at(exit_scores[pos, :, 1:], batch.sequences[segments], path_scores)
        backward[pos] = _log_product(exit_scores[pos], potentials.T)

    log_z = forward[-1, :, OUTSIDE, None]
    context_scores = (entry_scores - log_z)[batch.firsts, batch.sequences] + backward[
        stops, batch.sequences
    ]
    max_scores = forward[:-1].max(axis=2, keepdims=True)
    alpha = np.exp(forward[:-1] - max_scores)
    beta = np.exp(exit_scores[:-1] + max_scores - log_z)
    return np.exp(context_scores[:, 1:] + scores), potentials * np.tensordot(
        alpha, beta, ([0, 1], [0, 1])
    )


def _log_product(log_scores: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    max_scores = log_scores.max(axis=1, keepdims=True)
    return max_scores + np.log(np.exp(log_scores - max_scores) @ potentials)


def _observed_transitions(batch: Batch, n_labels: int) -> np.ndarray:
    """Count observed label transitions. The outside-to-outside count is not meaningful."""
    entities = np.flatnonzero(batch.labels)
    starts = batch.firsts[entities]
    sequences = batch.sequences[entities]
    shape = (batch.firsts + batch.lengths).max() + 1, batch.sequences.max() + 1
    prev_labels = np.zeros(shape, int)
    next_labels = np.zeros(shape, int)
    prev_labels[starts + batch.lengths[entities], sequences] = batch.labels[entities]
    next_labels[starts, sequences] = batch.labels[entities]
    return np.bincount(
        (prev_labels * n_labels + next_labels).ravel(), minlength=n_labels**2
    ).reshape(n_labels, n_labels)
