"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

Each line is segmented into entities of at most ``MAX_TOKENS`` tokens and single non-entity tokens.
An entity's score is the sum of its feature weights for its kind, plus a transition weight if it
directly follows another entity. Non-entity tokens score 0. Training maximises the conditional
likelihood of the annotated segmentations, and decoding finds the highest-scoring segmentation, so
both model entity boundaries and kinds jointly.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lotmend.llm.pii.patterns import Span
from lotmend.llm.pii.segments import FEATURE_BUCKETS, TokenizedLines

Example = tuple[str, Sequence[Span]]

_TOKEN_BATCH_SIZE = 8192
_BATCH_LINES = 256
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF parameters: entity kinds, feature weights and transition weights."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 6) -> SpanModel:
        """Train a model on annotated lines using AdaGrad.

        Spans that are not candidate segments or that overlap an earlier span are ignored.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("training needs at least one annotated span")
        weights = np.zeros((FEATURE_BUCKETS, len(kinds)), np.float32)
        model = cls(kinds, weights, np.zeros((len(kinds), len(kinds))))
        batches = [
            Lattice(examples[batch_start : batch_start + _BATCH_LINES], kinds)
            for batch_start in range(0, len(examples), _BATCH_LINES)
        ]
        grad_sq_sum = np.full_like(weights, 0.1)
        transition_grad_sq_sum = np.ones_like(model.transitions)
        for lattice in batches * epochs:
            grad, transition_grad = lattice.gradients(model)
            grad_sq_sum[lattice.used] += grad**2
            weights[lattice.used] -= (
                _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[lattice.used])
            )
            transition_grad_sq_sum += transition_grad**2
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / transition_grad_sq_sum**0.5
            )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return sum(self.weights[column] for column in features.T)

    def decode(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each line."""
        spans_by_line: list[list[Span]] = [[] for _ in lines]
        if lines:
            tokens = TokenizedLines(lines)
            for first, end, kind in self._best_path(self._promising(tokens)):
                span = Span(
                    self.kinds[kind], int(tokens.start[first]), int(tokens.end[end - 1])
                )
                spans_by_line[tokens.line[first]].append(span)
        return spans_by_line

    def _promising(self, tokens: TokenizedLines) -> list[tuple[int, int, int, float]]:
        """Return pruned candidate entities, sorted by start token.

        An entity that cannot score above 0, even with the best transition on both sides, cannot
        improve any path and is dropped.
        """
        score_threshold = -2 * max(self.transitions.max(), 0)
        entities = []
        for batch_start in range(0, tokens.count, _TOKEN_BATCH_SIZE):
            candidates = tokens.candidates(
                np.arange(
                    batch_start, min(batch_start + _TOKEN_BATCH_SIZE, tokens.count)
                )
            )
            scores = self.scores(candidates.features)
            rows, kinds = np.nonzero(scores > score_threshold)
            starts = candidates.first[rows]
            columns = (
                starts,
                starts + candidates.length[rows],
                kinds,
                scores[rows, kinds],
            )
            entities += sorted(zip(*(column.tolist() for column in columns)))
        return entities

    def _best_path(
        self, entities: list[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding over entities only, since non-entity tokens score 0."""
        backpointers: list[int] = []
        pending: list[tuple[int, float, int]] = []
        adjacent: list[tuple[float, int]] = []
        position, best_non_adjacent = -1, (0.0, -1)
        for entity_idx, (first, end, kind, score) in enumerate(entities):
            if first > position:
                position, best_non_adjacent, adjacent = (
                    first,
                    max([best_non_adjacent, *adjacent]),
                    [],
                )
                while pending and pending[0][0] <= first:
                    path_end, *path = heapq.heappop(pending)
                    if path_end == first:
                        adjacent.append(tuple(path))
                    else:
                        best_non_adjacent = max(best_non_adjacent, tuple(path))
            with_transitions = (
                (total + self.transitions[entities[i][2], kind], i)
                for total, i in adjacent
            )
            total, prev_idx = max([best_non_adjacent, *with_transitions])
            backpointers.append(prev_idx)
            heapq.heappush(pending, (end, total + score, entity_idx))
        _, last_idx = max(
            [best_non_adjacent, *adjacent, *(path[1:] for path in pending)]
        )
        path = []
        while last_idx >= 0:
            path.append(entities[last_idx][:3])
            last_idx = backpointers[last_idx]
        return path[::-1]


class Lattice:
    """Candidate segments and their ground-truth labels for a batch of annotated lines."""

    def __init__(self, examples: Sequence[Example], kinds: tuple[str, ...]):
        self.tokens = tokens = TokenizedLines([line for line, _ in examples])
        candidates = tokens.candidates(np.arange(tokens.count))
        self.first = candidates.first
        self.end = candidates.first + candidates.length
        self.features = candidates.features
        self.used, inverse_indices = np.unique(self.features, return_inverse=True)
        self._slots = inverse_indices.reshape(self.features.shape)

        key_columns = (
            tokens.line[self.first],
            tokens.start[self.first],
            tokens.end[self.end - 1],
        )
        row_by_span = {
            key: row
            for row, key in enumerate(zip(*(col.tolist() for col in key_columns)))
        }
        self.truth = np.zeros((len(self.first), len(kinds)), bool)
        self.true_transitions = np.zeros((len(kinds), len(kinds)))
        last_end, last_kind = -1, 0
        for line_idx, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                row, kind = row_by_span.get(
                    (line_idx, span.start, span.end)
                ), kinds.index(span.kind)
                if row is not None and self.first[row] >= last_end:
                    self.truth[row, kind] = True
                    self.true_transitions[last_kind, kind] += (
                        self.first[row] == last_end
                    )
                    last_end, last_kind = self.end[row], kind

        # Group by token position so that each forward-backward step is vectorized across lines.
        positions = np.arange(tokens.count) - tokens.line_starts[tokens.line]
        self._is_bound = tokens.start < 0
        positions[self._is_bound] = -1
        self._steps = [
            (
                np.flatnonzero(positions == step),
                np.flatnonzero(positions[self.first] == step),
            )
            for step in range(positions.max() + 1)
        ]

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the ``used`` features and the transitions."""
        probs, expected_transitions = self.marginals(model)
        errors = np.repeat(probs - self.truth, self._slots.shape[1], axis=0)
        grads_by_kind = [
            np.bincount(self._slots.ravel(), error, len(self.used))
            for error in errors.T
        ]
        return (
            np.column_stack(grads_by_kind),
            expected_transitions - self.true_transitions,
        )

    def marginals(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute entity marginals and expected transition counts using forward-backward.

        State 0 is the non-entity state, and the remaining states are the entity kinds.
        """
        scores = model.scores(self.features)
        transitions = np.pad(model.transitions, ((1, 0), (1, 0)))
        shape = (self.tokens.count, len(transitions))
        alpha_end, alpha_start, beta_start, beta_end = (
            np.full(shape, -np.inf) for _ in range(4)
        )
        alpha_end[self.tokens.line_starts, 0] = 0
        for token_idx, rows in self._steps:
            alpha_start[token_idx] = _log_matmul(alpha_end[token_idx], transitions)
            alpha_end[token_idx + 1, 0] = alpha_start[token_idx, 0]
            ends = self.end[rows]
            forward_scores = alpha_start[self.first[rows], 1:] + scores[rows]
            alpha_end[ends, 1:] = np.logaddexp(alpha_end[ends, 1:], forward_scores)
        beta_end[self._is_bound] = 0
        for token_idx, rows in reversed(self._steps):
            beta_start[token_idx, 0] = beta_end[token_idx + 1, 0]
            backward_scores = scores[rows] + beta_end[self.end[rows], 1:]
            np.logaddexp.at(beta_start[:, 1:], self.first[rows], backward_scores)
            beta_end[token_idx] = _log_matmul(beta_start[token_idx], transitions.T)
        log_z = beta_end[self.tokens.line_starts, 0][self.tokens.line, None]
        probs = np.exp(
            (alpha_start - log_z)[self.first, 1:] + scores + beta_end[self.end, 1:]
        )
        transition_log_probs = (
            (alpha_end - log_z)[:, 1:, None]
            + model.transitions
            + beta_start[:, None, 1:]
        )
        return probs, np.exp(transition_log_probs).sum(axis=0)


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply two matrices in log space."""
    row_max = rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(rows - row_max) @ np.exp(matrix))
