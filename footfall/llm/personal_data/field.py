"""A semi-Markov conditional random field (CRF) that segments text into entities and non-entities.

See Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004). A
segmentation's score is the sum of each entity's feature weights for its label, plus a transition
weight for each pair of adjacent labels. Viterbi decoding chooses boundaries and labels jointly.
"""

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np

from footfall.llm.personal_data.patterns import Span
from footfall.llm.personal_data.segments import (
    Segment,
    find_candidate_runs,
    find_candidates,
)

_OUTSIDE_LABEL = 0
_LEARNING_RATE = 0.5


class _Edge(NamedTuple):
    """A lattice edge between two boundaries, covering a candidate segment or non-entity text."""

    source: int
    target: int
    segment: Segment | None
    features: list[int]


class _ViterbiState(NamedTuple):
    """The best paths to a boundary, indexed by their last label."""

    scores: np.ndarray
    # Backpointers as linked lists of (last entity, previous node), or None if a path has no entity.
    trails: list[tuple | None]


@dataclass(frozen=True)
class SpanCRF:
    """A trained CRF. Label 0 is non-entity text, and label n is the entity kind `kinds[n - 1]`."""

    kinds: list[str]
    features: dict[str, int]
    # Indexed by [feature, label].
    weights: np.ndarray
    # Indexed by [previous label, next label].
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, Sequence[Span]]], epochs: int = 3
    ) -> Self:
        """Train on (text, spans) examples by maximum likelihood, using SGD with AdaGrad.

        Spans that match no candidate segment are ignored. If two spans overlap, the first is used.
        """
        examples = list(examples)
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        runs = [
            (run, spans)
            for text, spans in examples
            for run in find_candidate_runs(text)
        ]
        names = sorted(
            {name for run, _ in runs for segment in run for name in segment.features}
        )
        n_labels = len(kinds) + 1
        features = {name: index for index, name in enumerate(names)}
        model = cls(
            kinds,
            features,
            np.zeros((len(names), n_labels)),
            np.zeros((n_labels, n_labels)),
        )

        lattices = ((model._edges(run), spans) for run, spans in runs)
        samples = [(edges, model._path_of(edges, spans)) for edges, spans in lattices]
        sq_grad_sums = np.full_like(model.weights, 0.1), np.full_like(
            model.transitions, 0.1
        )
        rng = random.Random(0)
        for _ in range(epochs):
            rng.shuffle(samples)
            for edges, gold_path in samples:
                rows, weight_grad, transition_grad = model._gradient(edges, gold_path)
                sq_grad_sums[0][rows] += weight_grad**2
                sq_grad_sums[1][:] += transition_grad**2
                model.weights[rows] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(sq_grad_sums[0][rows])
                )
                model.transitions[:] += (
                    _LEARNING_RATE * transition_grad / np.sqrt(sq_grad_sums[1])
                )
        return model

    def spans(self, text: str) -> list[Span]:
        """Return the entity spans in the highest-scoring segmentation of `text`.

        Entity length is bounded, so states are kept only for the next few boundaries. Lines can
        therefore be any length, even all-numeric lines where every candidate overlaps another.
        """
        state = self._no_paths()
        pending = defaultdict(self._no_paths)
        state.scores[_OUTSIDE_LABEL] = 0
        for start, segments in groupby(
            find_candidates(text), lambda segment: segment.start
        ):
            for pos in [*sorted(pos for pos in pending if pos < start), start]:
                state = self._over_plain_text(state, pending[pos])
                del pending[pos]
            transition_scores = state.scores[:, None] + self.transitions
            entry_scores = transition_scores.max(0)
            prev_labels = transition_scores.argmax(0)
            entry_scores[_OUTSIDE_LABEL] = -np.inf
            for segment in segments:
                path_scores = entry_scores + self.weights[self._rows(segment)].sum(0)
                target = pending[segment.reach]
                for label in np.flatnonzero(path_scores > target.scores):
                    entity = Span(self.kinds[label - 1], segment.start, segment.end)
                    target.scores[label] = path_scores[label]
                    target.trails[label] = entity, state.trails[prev_labels[label]]

        for pos in [*sorted(pending), len(text) + 1]:
            state = self._over_plain_text(state, pending[pos])
        entities = []
        backpointer = state.trails[_OUTSIDE_LABEL]
        while backpointer:
            entity, backpointer = backpointer
            entities.append(entity)
        return entities[::-1]

    def _no_paths(self) -> _ViterbiState:
        n_labels = len(self.transitions)
        return _ViterbiState(np.full(n_labels, -np.inf), [None] * n_labels)

    def _over_plain_text(
        self, source: _ViterbiState, target: _ViterbiState
    ) -> _ViterbiState:
        """Update `target` with the best non-entity transition from the previous boundary."""
        path_scores = source.scores + self.transitions[:, _OUTSIDE_LABEL]
        prev_label = path_scores.argmax()
        target.scores[_OUTSIDE_LABEL], target.trails[_OUTSIDE_LABEL] = (
            path_scores[prev_label],
            source.trails[prev_label],
        )
        return target

    def _rows(self, segment: Segment) -> list[int]:
        """Return the weight row indices of a segment's features, skipping any unseen in training."""
        return sorted(
            self.features[name] for name in segment.features if name in self.features
        )

    def _edges(self, run: list[Segment]) -> list[_Edge]:
        """Build a run's edges, sorted by source. The last covers the trailing non-entity text."""
        positions = sorted(
            {pos for segment in run for pos in (segment.start, segment.reach)}
        )
        boundaries = {pos: index for index, pos in enumerate(positions)}
        edges = [_Edge(index, index + 1, None, []) for index in range(len(positions))]
        for segment in run:
            source = boundaries[segment.start]
            target = boundaries[segment.reach]
            edges.append(_Edge(source, target, segment, self._rows(segment)))
        return sorted(edges, key=lambda edge: edge.source)

    def _start(self, edges: list[_Edge]) -> np.ndarray:
        """Return the initial [boundary, label] scores. Every run starts from the outside label."""
        scores = np.full((edges[-1].target + 1, len(self.transitions)), -np.inf)
        scores[0, _OUTSIDE_LABEL] = 0
        return scores

    def _scores(self, edge: _Edge) -> np.ndarray:
        """Return an edge's emission score for each label."""
        scores = self.weights[edge.features].sum(0)
        scores[_OUTSIDE_LABEL if edge.segment else slice(1, None)] = -np.inf
        return scores

    def _path_of(
        self, edges: list[_Edge], spans: Sequence[Span]
    ) -> list[tuple[int, int]]:
        """Return the gold path for `spans` as (edge index, label) pairs."""
        gold_labels = {
            (span.start, span.end): self.kinds.index(span.kind) + 1 for span in spans
        }
        outgoing = {}
        for index, edge in enumerate(edges):
            if not edge.segment:
                outgoing.setdefault(edge.source, (index, _OUTSIDE_LABEL))
            elif label := gold_labels.get((edge.segment.start, edge.segment.end)):
                outgoing[edge.source] = (index, label)
        path, boundary = [], 0
        while boundary in outgoing:
            path.append(outgoing[boundary])
            boundary = edges[path[-1][0]].target
        return path

    def _gradient(
        self, edges: list[_Edge], path: list[tuple[int, int]]
    ) -> tuple[np.ndarray, ...]:
        """Return a path's log-likelihood gradient as (rows, weight gradient, transition gradient).

        The gradient is the observed counts minus the expected counts from forward-backward.
        """
        potentials = (
            np.array([self._scores(edge) for edge in edges])[:, None, :]
            + self.transitions
        )
        forward = self._start(edges)
        backward = self._start(edges)[::-1]
        for (source, target, *_), potential in zip(edges, potentials):
            incoming = np.logaddexp.reduce(forward[source, :, None] + potential, axis=0)
            forward[target] = np.logaddexp(forward[target], incoming)
        for (source, target, *_), potential in zip(edges[::-1], potentials[::-1]):
            outgoing = np.logaddexp.reduce(potential + backward[target], axis=1)
            backward[source] = np.logaddexp(backward[source], outgoing)

        sources, targets, _, features = zip(*edges)
        edge_scores = (
            forward[sources, :, None] + potentials + backward[targets, None, :]
        )
        edge_grad = -np.exp(edge_scores - forward[-1, _OUTSIDE_LABEL])
        prev_label = _OUTSIDE_LABEL
        for index, label in path:
            edge_grad[index, prev_label, label] += 1
            prev_label = label

        rows, inverse = np.unique(
            [row for edge_rows in features for row in edge_rows], return_inverse=True
        )
        weight_grad = np.zeros((len(rows), len(self.transitions)))
        np.add.at(
            weight_grad,
            inverse,
            np.repeat(edge_grad.sum(1), list(map(len, features)), axis=0),
        )
        transition_grad = edge_grad.sum(0)
        # The score of non-entity text must not depend on how many boundaries split it.
        transition_grad[_OUTSIDE_LABEL, _OUTSIDE_LABEL] = 0
        return rows, weight_grad, transition_grad
