"""Text segmentation that puts identical windows in segments with the same key.

A window's key is derived from its minimizer: the smallest hash among its seeds, the shorter n-grams
it contains. This depends only on the window's content. Adjacent windows usually share a minimizer,
and a segment is the text covered by a run of such windows. See Li et al., "Memory Efficient
Minimum Substring Partitioning" (2013).
"""

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    ByteBatch,
    WordBatch,
    reduce_windows,
    splitmix64,
    ngram_hashes,
    find_item_indices,
    ranges,
    run_start_mask,
)

Units = ByteBatch | WordBatch

# `start` and `length` are in units. `text` is null if the same text is known to occur earlier.
EXCERPT_SCHEMA = (
    "doc_id bigint, start int, length int, key bigint, size int, text binary"
)

# Cap the windows per segment, since periodic text has the same minimizer throughout.
_MAX_WINDOWS = 256
_WINDOW_BATCH_SIZE = 1 << 15
_CACHE_BYTES = 8 << 20


def split_into_segments(
    units: Units, window: int, seed_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row index in the batch, start offset in its text, length and key."""
    run_starts, minimizers = _minimizer_runs(units, window, seed_length)
    bounds = units.bounds
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([run_starts, bounds, start_limits]))
    split_points = split_points[run_start_mask(split_points)]
    is_valid = (
        split_points[:-1] < start_limits[find_item_indices(bounds, split_points[:-1])]
    )
    starts = split_points[:-1][is_valid]
    ends = split_points[1:][is_valid]

    n_segments = (ends - starts - 1) // _MAX_WINDOWS + 1
    starts = np.repeat(starts, n_segments) + ranges(0, n_segments) * _MAX_WINDOWS
    n_windows = np.minimum(np.repeat(ends, n_segments) - starts, _MAX_WINDOWS)
    rows = find_item_indices(bounds, starts)
    keys = splitmix64(minimizers[find_item_indices(run_starts, starts)]).view(np.int64)
    return rows, starts - bounds[rows], n_windows + window - 1, keys


def _minimizer_runs(
    units: Units, window: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and minimizer of each run of windows. Every text starts a new run.

    Two windows in a run can only be identical if the minimizer recurs, so the run is split at its
    first recurrence. A segment with an internal repeat thus always shares its key with another one.
    """
    run_starts = [np.empty(0, np.int64)]
    run_minimizers = [np.empty(0, np.uint64)]
    hashes, bounds = units.hashes(), units.bounds
    for offset in range(0, len(hashes) - window + 1, _WINDOW_BATCH_SIZE):
        seed_hashes = ngram_hashes(
            hashes[offset : offset + _WINDOW_BATCH_SIZE + window - 1], seed_length
        )
        minimizers = reduce_windows(seed_hashes, window - seed_length + 1, np.minimum)
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            bounds[(bounds >= offset) & (bounds < offset + len(minimizers))] - offset
        ] = True
        candidates = np.flatnonzero(
            is_run_start | (minimizers == seed_hashes[window - seed_length :])
        )
        split_points = candidates[
            is_run_start[candidates] | np.roll(is_run_start[candidates], 1)
        ]
        run_starts.append(offset + split_points)
        run_minimizers.append(minimizers[split_points])
    return np.concatenate(run_starts), np.concatenate(run_minimizers)


class ExcerptExtractor:
    """Extracts segments from one task's texts and deduplicates them before the shuffle.

    The last few megabytes of segments are cached with their positions. A segment with an earlier
    cached occurrence is emitted without its text, so a widely shared passage is rarely indexed.
    """

    def __init__(self) -> None:
        self._earliest: dict[bytes, tuple[int, int]] = {}
        self._size = 0

    def excerpts(
        self,
        units: Units,
        segments: tuple[np.ndarray, ...],
        doc_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Build rows for `segments` of texts that start at `offsets` in the documents `doc_ids`."""
        rows, starts, lengths, keys = segments
        unit_starts = units.bounds[rows] + starts
        byte_starts, byte_ends = units.byte_spans(unit_starts, unit_starts + lengths)
        data = units.data.tobytes()
        doc_ids = doc_ids[rows]
        starts = offsets[rows] + starts
        positions = zip(doc_ids.tolist(), starts.tolist())
        texts = [
            self._unless_seen(data[start:end], position)
            for start, end, position in zip(
                byte_starts.tolist(), byte_ends.tolist(), positions
            )
        ]
        columns = {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "key": keys,
            "size": pa.array([len(text or b"") for text in texts], pa.int32()),
            "text": pa.array(texts, pa.binary()),
        }
        return pa.record_batch(columns)

    def _unless_seen(self, text: bytes, position: tuple[int, int]) -> bytes | None:
        if self._earliest.get(text, position) < position:
            return None
        if self._size > _CACHE_BYTES:
            self._earliest, self._size = {}, 0
        self._earliest[text] = position
        self._size += len(text)
        return text
