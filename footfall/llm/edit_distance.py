"""Bit-parallel minimum edit distance between a pattern and any substring of a text.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (1999). Each column of the distance matrix is encoded as two bit vectors, `vp` and
`vn`, which mark the rows with positive and negative vertical deltas. `hp` and `hn` mark the
horizontal deltas between adjacent columns.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def build_match_masks(pattern: Iterable) -> dict:
    """Map each symbol to a bitmask of its positions in the pattern."""
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    masks = build_match_masks(pattern)
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = all_rows_mask - (all_rows_mask >> 1)
    vp = all_rows_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        vp, vn, hp, hn = _advance_column(masks[character], vp, vn)
        vp &= all_rows_mask
        if hp & last_row_mask:
            distance += 1
        elif hn & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
    return min_distance


def batch_substring_edit_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute `substring_edit_distance` for a batch of (pattern, text) pairs.

    Patterns must have 1 to 64 symbols. `match_masks` yields one array per text position, holding
    each pattern's bitmask for the symbol at that position in its text.
    """
    distances = lengths.astype(np.uint64)
    last_rows = distances - 1
    min_distances = distances.copy()
    vp = ~np.zeros_like(distances)
    vn = np.zeros_like(distances)
    for match_mask in match_masks:
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn)
        distances += hp >> last_rows & 1
        distances -= hn >> last_rows & 1
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)


def _advance_column(match_mask, vp, vn):
    """Return the next column's vertical and horizontal deltas as (vp, vn, hp, hn)."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = hp << 1
    return (hn << 1) | ~(diagonal_zero | hp_shifted), hp_shifted & diagonal_zero, hp, hn
