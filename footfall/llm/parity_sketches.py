"""Word shingle sets, and parity sketches that give a lower bound on their symmetric difference.

Each shingle flips one bit of a sketch, chosen by its hash. Shingles that two sets share cancel out,
so the Hamming distance of two sketches is at most the size of the sets' symmetric difference. See
Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).

For the join, a sketch has one bit for every 64-bit hash. It is split into blocks, each keyed by the
XOR of the positions of its set bits. For pairwise comparison, it is folded into a few 64-bit words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    splitmix64,
    ngram_hashes,
    ranges,
    run_start_mask,
)

_FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for near-duplicates."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def allows(self, difference, total_size):
        """Check if two sets with this symmetric difference and sum of sizes meet the threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def greatest_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands of a set and of any smaller set that could be similar to it.

        A set's band is the bit length of its size.
        """
        min_match_size = -(-size * self.percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than `shingle_size` words forms a single shingle.
    """
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = splitmix64(ngram_hashes(hashes, shingle_size))
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            yield splitmix64(
                ngram_hashes(hashes[start:end], end - start) + (end - start)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            yield sorted_shingles[run_start_mask(sorted_shingles)]


def compute_block_keys(
    shingles: np.ndarray, band: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, int]:
    """Return the join keys of a set's sketch blocks in a band, and how many the join may skip.

    This is prefix filtering: if two sets differ in at most d shingles, their sketches differ in at
    most d blocks. Under a global block order, the first d + 1 blocks of each sketch must then
    overlap. A sketch has about twice that many blocks, so the join can skip the most frequent ones.
    Empty blocks sort last and are included only if there are too few non-empty ones.
    """
    max_size = (1 << band) - 1
    n_blocks = 2 * (similarity.greatest_difference(max_size) + 1)
    prefix_length = similarity.greatest_difference(min(len(shingles), max_size)) + 1
    block_ids = (shingles >> 32) * n_blocks >> 32
    block_starts = np.flatnonzero(run_start_mask(block_ids))
    block_ids = block_ids[block_starts]
    parities = np.bitwise_xor.reduceat(shingles, block_starts)
    if len(block_ids) < prefix_length:
        empty_ids = np.setdiff1d(np.arange(n_blocks, dtype=np.uint64), block_ids)[
            : prefix_length - len(block_ids)
        ]
        block_ids = np.append(block_ids, empty_ids)
        parities = np.append(parities, np.zeros_like(empty_ids))
    return (parities ^ splitmix64(block_ids << 6 | band)).view(np.int64), len(
        block_ids
    ) - prefix_length


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a matrix of equal-width parity sketches, with one row of 64-bit words per set."""
    width = max(map(len, sets)) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros((len(sets), width), np.uint64)
    for sketch, shingles in zip(sketches, sets):
        np.bitwise_xor.at(
            sketch, (shingles >> 6) % width, np.uint64(1) << (shingles & 63)
        )
    return sketches


def find_spanning_links(
    sets: Sequence[np.ndarray],
    components: np.ndarray,
    is_probe: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield enough similar (probe, non-probe) index pairs to connect all such pairs.

    Sets with the same label in `components` are already connected and are not compared. Other pairs
    are filtered by sketch distance, then verified exactly, closest first.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    members = np.flatnonzero(~is_probe)
    components = components.copy()
    for probe in np.flatnonzero(is_probe):
        candidates = members[components[members] != components[probe]]
        distances = _hamming_distances(sketches[candidates], sketches[probe])
        is_close = similarity.allows(distances, sizes[candidates] + sizes[probe])
        candidates = candidates[is_close][np.argsort(distances[is_close])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            difference = len(
                np.setxor1d(sets[probe], sets[candidate], assume_unique=True)
            )
            if similarity.allows(difference, sizes[probe] + sizes[candidate]):
                yield probe, candidate
                components[components == components[candidate]] = components[probe]
                candidates = candidates[components[candidates] != components[probe]]


def find_all_links(
    sets: Sequence[np.ndarray], is_probe: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index with the indices of all similar non-probe sets.

    Candidates that pass the sketch filter are verified in one batch by marking the probe's shingles
    and counting each candidate's overlap.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.flatnonzero(~is_probe)
    offsets = lengths_to_offsets(sizes)
    marked_by = np.full(len(unique_shingles), -1)
    for probe in np.flatnonzero(is_probe):
        distances = _hamming_distances(sketches[members], sketches[probe])
        candidates = members[
            similarity.allows(distances, sizes[members] + sizes[probe])
        ]
        marked_by[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
        is_shared = (
            marked_by[shingle_ids[ranges(offsets[candidates], sizes[candidates])]]
            == probe
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        total_sizes = sizes[candidates] + sizes[probe]
        yield probe, candidates[
            similarity.allows(total_sizes - 2 * overlaps, total_sizes)
        ]


def _hamming_distances(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ other).sum(1, dtype=np.int64)
