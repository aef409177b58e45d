"""Word-level passage deduplication using relative Lempel-Ziv parsing.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes for Large-Scale Storage
and Retrieval" (2010). The reference for a passage is all preceding text. It is partitioned into
blocks, and each segment is parsed against the only block in which it can have a long factor.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from footfall.llm.arrays import WordBatch, run_start_mask, unflatten
from footfall.llm.repeats.blocks import RepeatSearchConfig, remove_repeats


def remove_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Matching runs on the input, so a removed passage still counts as the source of later
    ones. Words are separated by ASCII whitespace and compared without normalization.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the removed `spans` as
    zero-based, end-exclusive word offsets, and the remaining words joined by single spaces as
    `text`.

    A null text has no words, and texts are never truncated. Ids are resolved by
    `deduplicate_by_id`, so a duplicate row does not match itself. Other columns are ignored, and
    empty input returns no rows.
    """
    cleaned = remove_repeats(
        documents, RepeatSearchConfig(WordBatch, 6, min_words, long_factors)
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "CAST(kept AS string) AS text",
    )


def long_factors(
    texts: pa.Array, _keys: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily parse each text against preceding text and return factors of `window` words or more.

    All texts are parsed in lockstep. A factor is looked up in the block's index and extended while
    it matches its source. A plain greedy parse would resume at the factor's end and miss a repeat
    that straddles this boundary, so parsing resumes at the first window that crosses it.
    """
    words = WordBatch(texts)
    _, symbols = words.vocabulary()
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    match_starts, sources = _index(symbols, text_ends, window)
    match_starts = np.append(match_starts, len(symbols))

    cursors = words.bounds[:-1]
    limits = words.bounds[1:]
    starts, ends = [], []
    while len(cursors):
        # Words before the next matching window are literals or parts of short factors.
        match_indices = np.searchsorted(match_starts, cursors)
        match_indices = match_indices[match_starts[match_indices] < limits]
        start = match_starts[match_indices]
        source = sources[match_indices]
        limits = text_ends[start]
        max_lengths = np.minimum(limits - start, text_ends[source] - source)
        end = start + _match_lengths(symbols, start, source, window, max_lengths)
        starts.append(start)
        ends.append(end)
        cursors = end - window + 1
    return np.concatenate(starts), np.concatenate(ends)


def _index(
    symbols: np.ndarray, text_ends: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the starts of windows seen earlier in the block, and the first occurrence of each."""
    starts = np.flatnonzero(np.arange(len(symbols)) + window <= text_ends)
    window_symbols = sliding_window_view(symbols, window)[starts].ravel()
    ngrams = unflatten(window_symbols, np.arange(len(starts) + 1) * window)
    # Dictionary encoding assigns ids in order of first occurrence.
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    sources = starts[run_start_mask(np.maximum.accumulate(ngram_ids))][ngram_ids]
    return starts[sources < starts], sources[sources < starts]


def _match_lengths(
    symbols: np.ndarray,
    starts: np.ndarray,
    sources: np.ndarray,
    min_length: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Extend matches of `min_length` symbols, up to `max_lengths`, and return their lengths."""
    lengths = np.full(len(starts), min_length)
    active = np.flatnonzero(lengths < max_lengths)
    while len(active):
        offsets = lengths[active]
        active = active[
            symbols[starts[active] + offsets] == symbols[sources[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths
