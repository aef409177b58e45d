"""Max-plus transfer matrices, which allow the chunks of a text to be processed independently.

The state at a boundary is the piece that covers the first character after it. A chunk's matrix
holds the best path score from each entry state to each exit state. The max-plus matrix product is
associative, so the matrices can be combined by tree reduction.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm.pieces.lattice import Lattice

# Pieces never cross the boundary between a word and the following space.
_FIRST_WORD_END = re.compile("[^ ](?= )")
_LAST_WORD_END = re.compile(".*[^ ](?= )", re.DOTALL)


class Chunk(NamedTuple):
    """A slice of a document that extends into adjacent chunks by the maximum piece length."""

    text: str
    # Boundary offsets in `text`. `start` is 0 for the first chunk and `end` is None for the last.
    start: int
    end: int | None


def compute_transfer_matrices(
    lattice: Lattice, chunks: Sequence[Chunk]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, how far before its start each entry piece begins, and its matrix."""
    unknown_id = lattice.vocabulary.unknown_id
    chunks = [_drop_interior_words(chunk, lattice.longest) for chunk in chunks]
    entry_states = [
        (
            _boundary_states(lattice, text, start)
            if start
            else np.array([[0, 0, unknown_id]])
        )
        for text, start, _ in chunks
    ]
    suffixes = [
        chunk.text[end:]
        for chunk, states in zip(chunks, entry_states)
        for end in states[:, 1]
    ]
    offsets, scores, last_ids = lattice.forward(
        suffixes, np.concatenate(entry_states)[:, 2]
    )

    for (text, start, end), states in zip(chunks, entry_states):
        shifts = offsets[: len(states), None] - states[:, 1:2]
        offsets = offsets[len(states) :]
        if end is None:
            matrix = scores[shifts + len(text)]
        else:
            exit_starts, _, exit_ids = _boundary_states(lattice, text, end).T
            positions = shifts + exit_starts
            exit_scores = lattice.step_scores(
                last_ids[positions].ravel(), np.tile(exit_ids, len(states))
            )
            matrix = scores[positions] + exit_scores.reshape(positions.shape)
        yield start - states[:, 0], matrix


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path from the initial to the final state.

    Adjacent matrices are multiplied in pairs, halving the problem at each level of recursion. Once
    the states between pairs are known, the state within each pair depends only on that pair.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [
        (left[:, :, None] + right[None, :, :]).max(axis=1) for left, right in pairs
    ]
    outer_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _boundary_states(lattice: Lattice, text: str, boundary: int) -> np.ndarray:
    """Return the start, end and id of each piece that covers the character at `boundary`."""
    states = [
        (start, end, lattice.ids[text[start:end]])
        for start in range(boundary - lattice.longest + 1, boundary + 1)
        for end in range(boundary + 1, min(start + lattice.longest, len(text)) + 1)
        if text[start:end] in lattice.ids
    ]
    if text[boundary] not in lattice.ids:
        states.append((boundary, boundary + 1, lattice.vocabulary.unknown_id))
    return np.array(states)


def _drop_interior_words(chunk: Chunk, max_piece_len: int) -> Chunk:
    """Drop complete words between the boundaries, since they add the same score to every path."""
    text, start, end = chunk
    interior = start + max_piece_len, (end or len(text)) - max_piece_len
    if not (first_match := _FIRST_WORD_END.search(text, *interior)):
        return chunk
    drop_start = first_match.end()
    drop_end = _LAST_WORD_END.match(text, *interior).end()
    return Chunk(
        text[:drop_start] + text[drop_end:],
        start,
        end and end - (drop_end - drop_start),
    )
