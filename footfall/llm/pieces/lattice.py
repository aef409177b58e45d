"""Viterbi segmentation of strings into pieces, as a longest path in the max-plus semiring.

Every occurrence of a piece is an edge weighted by its score, which is enough for a unigram model.
BPE fits the same formulation: a sequence of pieces is the BPE encoding if and only if each adjacent
pair is the BPE encoding of its own text. A transition therefore scores 0 for such a pair and
negative infinity otherwise, which leaves exactly one path with a finite score.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from footfall.llm.arrays import lengths_to_offsets, code_points, ranges, run_start_mask
from footfall.llm.pieces.vocabulary import Vocabulary

# Number of slots (a prime) in the cache of BPE pair validity checks.
_PAIR_CACHE_SIZE = 2_097_143
_UNKNOWN_PENALTY = 10


class Lattice:
    """Vectorised Viterbi search over a batch of strings, one character position at a time.

    The unknown token represents both out-of-vocabulary characters and the start of a string.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = {
            piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces) if piece
        }
        self.longest = max(map(len, self.ids))
        self._priorities = dict(zip(vocabulary.pieces, vocabulary.scores))
        self._lengths = np.array([len(piece) or 1 for piece in vocabulary.pieces])
        self._scores = np.array(vocabulary.scores, float)
        self._scores[vocabulary.unknown_id] = self._scores.min() - _UNKNOWN_PENALTY
        self._known_pairs = np.full(_PAIR_CACHE_SIZE, -1)

        # Store the trie as an index in which entry n packs node n's parent and edge character.
        prefixes = list(
            {piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes]
        )
        self._node_ids = np.array(
            [*(self.ids.get(prefix, -1) for prefix in prefixes), -1]
        )

    def encode(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated best-path token ids and each string's offsets into them."""
        unknown_id = self.vocabulary.unknown_id
        string_offsets, _, last_ids = self.forward(strings, unknown_id)
        on_path = np.zeros(len(last_ids), bool)
        positions = string_offsets[1:] - 1
        starts = string_offsets[:-1]
        while (is_active := positions > starts).any():
            positions = positions[is_active]
            starts = starts[is_active]
            on_path[positions] = True
            positions = positions - self._lengths[last_ids[positions]]

        ends = np.flatnonzero(on_path)
        ids = last_ids[ends].astype(np.int32)
        token_counts = np.ones(len(ends), int)
        oov_indices = np.flatnonzero(ids == unknown_id)
        text = " ".join(strings)
        oov_bytes = [text[end - 1].encode() for end in ends[oov_indices].tolist()]
        token_counts[oov_indices] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(ids, token_counts)
        offsets = lengths_to_offsets(token_counts)
        byte_ids = np.take(
            self.vocabulary.byte_ids, np.frombuffer(b"".join(oov_bytes), np.uint8)
        )
        ids[ranges(offsets[oov_indices], token_counts[oov_indices])] = byte_ids
        return ids, offsets[np.searchsorted(ends, string_offsets)]

    def forward(
        self, strings: Sequence[str], prev_ids: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Run the Viterbi forward pass, with `prev_ids` giving the piece before each string.

        A string of n characters has n + 1 positions. Returns the offset of each string's first
        position, and the score and last piece id of the best path to every position.
        """
        string_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        depths = ranges(0, np.diff(string_offsets))
        starts, ends, piece_ids = self._edges(" ".join([*strings, ""]), depths)
        end_depths = depths[ends].astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(end_depths, kind="stable")

        scores = np.full(len(depths), -np.inf)
        last_ids = np.zeros(len(depths), np.int64)
        scores[string_offsets[:-1]], last_ids[string_offsets[:-1]] = 0, prev_ids
        for lo, hi in pairwise(
            [*np.flatnonzero(run_start_mask(end_depths[order])), len(order)]
        ):
            edges = order[lo:hi]
            start = starts[edges]
            end = ends[edges]
            piece_id = piece_ids[edges]
            path_scores = scores[start] + self.step_scores(last_ids[start], piece_id)
            np.maximum.at(scores, end, path_scores)
            best = np.flatnonzero(path_scores == scores[end])
            last_ids[end[best]] = piece_id[best]
        return string_offsets, scores, last_ids

    def step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the scores added by appending `piece_ids` to paths that end in `prev_ids`."""
        if not self.vocabulary.merges:
            return self._scores[piece_ids]
        vocab_size = len(self._scores)
        pair_keys = prev_ids * vocab_size + piece_ids
        entries = self._known_pairs[pair_keys % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            is_valid = [
                self._are_neighbours(*divmod(key, vocab_size))
                for key in new_keys.tolist()
            ]
            self._known_pairs[new_keys % _PAIR_CACHE_SIZE] = new_entries = (
                new_keys << 1 | is_valid
            )
            entries[cache_misses] = new_entries[inverse]
        return np.where(entries & 1, self._scores[piece_ids], -np.inf)

    def _edges(self, text: str, depths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece match within a single string of `text`."""
        characters = code_points(text)
        has_next = np.append(depths[1:] > 0, False)
        starts = np.flatnonzero(has_next)
        nodes, edges = np.full(len(starts), -1), []
        for length in range(1, self.longest + 1):
            nodes = self._branches.get_indexer(
                nodes << 21 | characters[starts + length - 1]
            )
            piece_ids = self._node_ids[nodes]
            if length == 1:
                piece_ids[piece_ids < 0] = self.vocabulary.unknown_id
            matches = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (starts[matches], starts[matches] + length, piece_ids[matches])
            )
            active = np.flatnonzero((nodes >= 0) & has_next[starts + length])
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*edges)))

    def _are_neighbours(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        expected = [
            piece
            for piece_id in (left_id, right_id)
            if (piece := self.vocabulary.pieces[piece_id])
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            if (best := max(priorities)) == -np.inf:
                break
            index = priorities.index(best)
            symbols[index] += symbols.pop(index + 1)
        return symbols == expected
