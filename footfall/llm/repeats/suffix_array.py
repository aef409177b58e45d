"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007), and
Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    ByteBatch,
    flatten,
    sliding_uint64,
    find_item_indices,
    split_ranges_by_size,
    ranges,
    run_start_mask,
)
from footfall.llm.repeats.blocks import RepeatSearchConfig, remove_repeats

# Prefix length in bytes for the initial suffix buckets. A prefix fits in one 64-bit integer.
_Q = 8
# Small buckets are refined together in batches of about this many suffixes.
_BATCH_SIZE = 1 << 14


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document, even if the two overlap. Matching runs on the input and never crosses documents.

    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    as end-exclusive UTF-8 byte offsets, and the remaining bytes as `kept`. That column is binary
    because a span may end inside a multi-byte character.

    A null text is treated as empty, and texts are never truncated. Ids are resolved by
    `deduplicate_by_id`, so a duplicate row does not match itself. Other columns are ignored, and
    empty input returns no rows.
    """
    cleaned = remove_repeats(
        documents, RepeatSearchConfig(ByteBatch, 1, min_bytes, repeated_strings)
    )
    return cleaned.withColumnRenamed("n_units", "n_bytes")


def repeated_strings(
    texts: pa.Array, keys: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the spans covered by substrings of `window` bytes that occur earlier in the block.

    Identical texts have identical suffixes, so only the first occurrence is indexed. A text whose
    key is unique after this deduplication has no repeats and is skipped too.
    """
    _, bounds = flatten(texts)
    text_ids = texts.dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(np.maximum.accumulate(text_ids))
    duplicate_rows = np.flatnonzero(~is_first)
    distinct_rows = np.flatnonzero(is_first)
    _, key_ids, key_counts = np.unique(
        keys[distinct_rows], return_inverse=True, return_counts=True
    )
    indexed_rows = distinct_rows[key_counts[key_ids] > 1]

    data, indexed_bounds = flatten(texts.take(indexed_rows))
    duplicate_starts = np.sort(_find_duplicate_starts(data, indexed_bounds, window))
    rows = find_item_indices(indexed_bounds, duplicate_starts)
    duplicate_starts += (bounds[indexed_rows] - indexed_bounds[:-1])[rows]
    is_span_start = run_start_mask(
        duplicate_starts - np.arange(len(duplicate_starts))
    ) | run_start_mask(rows)
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    return np.append(starts, bounds[duplicate_rows]), np.append(
        ends, bounds[duplicate_rows + 1]
    )


def _find_duplicate_starts(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts of `window`-byte substrings within a text, excluding first occurrences."""
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[is_valid_start[suffixes]].astype(np.int64)

    qgrams = sliding_uint64(data)
    match_indices = np.arange(1, len(suffixes))
    for offset in range(0, window, _Q):
        diff_bits = (
            qgrams[suffixes[match_indices] + offset]
            ^ qgrams[suffixes[match_indices - 1] + offset]
        )
        match_indices = match_indices[
            diff_bits << 8 * max(offset + _Q - window, 0) == 0
        ]
    group_starts = np.delete(np.arange(len(suffixes)), match_indices)
    first_occurrences = np.minimum.reduceat(suffixes, group_starts)
    return suffixes[
        suffixes
        > np.repeat(first_occurrences, np.diff(group_starts, append=len(suffixes)))
    ]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    A suffix's pointer is the first index of its bucket. Suffixes sharing an `offset`-byte prefix
    are sorted by the pointers of the suffixes `offset` bytes ahead. Pointers are updated as soon as
    a bucket splits, so later sorts reuse the order found so far and may resolve many bytes at once.
    """
    qgrams = sliding_uint64(data).byteswap()
    suffixes = np.argsort(qgrams).astype(np.int32)
    qgrams.sort()
    bucket_bounds = np.append(np.flatnonzero(run_start_mask(qgrams)), len(data)).astype(
        np.int32
    )
    del qgrams
    pointers = np.full(len(data) + depth, -1, np.int32)
    pointers[suffixes] = np.repeat(bucket_bounds[:-1], np.diff(bucket_bounds))

    for start, end in split_ranges_by_size(np.diff(bucket_bounds), _BATCH_SIZE):
        indices = np.arange(bucket_bounds[start], bucket_bounds[end])
        offset = _Q
        while len(indices) and offset < depth:
            indices = _refine_buckets(suffixes, pointers, indices, offset)
            offset += _Q
    return suffixes


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, offset: int
) -> np.ndarray:
    """Split the buckets at `indices` and return the indices still in non-singleton buckets."""
    bucket_suffixes = suffixes[indices]
    sort_keys = (pointers[bucket_suffixes].astype(np.int64) << 32) + pointers[
        bucket_suffixes + offset
    ]
    order = np.argsort(sort_keys)
    bucket_suffixes = bucket_suffixes[order]
    is_bucket_start = run_start_mask(sort_keys[order])
    suffixes[indices] = bucket_suffixes
    pointers[bucket_suffixes] = np.maximum.accumulate(indices * is_bucket_start)
    return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]
