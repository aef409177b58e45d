"""Downweight heavily duplicated texts so they do not skew corpus-level statistics.

A fingerprint is frequent if more than 0.1% of the corpus shares it. All of those texts still count,
but their combined weight is capped at that 0.1%. Each text has several fingerprints, each built from
two MinHash values of its shingles, so near duplicates almost certainly share at least one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    splitmix64,
    ngram_hashes,
    ranges,
    split_batches,
)

# Fewer than _MAX_FREQUENT_FINGERPRINTS * _NUM_FINGERPRINTS fingerprints are frequent, at any corpus size.
_MAX_FREQUENT_FINGERPRINTS = 1000
_NUM_FINGERPRINTS = 8
_SHINGLE_WORDS = 5
_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, 2 * _NUM_FINGERPRINTS + 1, dtype=np.uint64)) | 1
)


@dataclass(frozen=True)
class FrequentFingerprints:
    """Maps each frequent fingerprint in a corpus to the weight of a text that has it."""

    member_weights: dict[int, float]

    @classmethod
    def of(cls, texts: DataFrame) -> Self:
        """Find the frequent fingerprints in `text`. Null texts and those under five words have none."""

        def emit_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield pa.record_batch(
                    {"fingerprint": _compute_fingerprints(batch["text"])[1].ravel()}
                )

        threshold = max(texts.count() / _MAX_FREQUENT_FINGERPRINTS, 1)
        counts = (
            texts.mapInArrow(emit_fingerprints, "fingerprint bigint")
            .groupBy("fingerprint")
            .count()
        )
        frequent_counts = counts.filter(F.col("count") > threshold).collect()
        return cls(
            {fingerprint: threshold / count for fingerprint, count in frequent_counts}
        )

    def weights(self, texts: pa.Array) -> np.ndarray:
        """Return the weight of each text's most frequent fingerprint, or 1 if none is frequent."""
        weights = np.ones(len(texts))
        if self.member_weights:
            indices, fingerprints = _compute_fingerprints(texts)
            weights[indices] = [
                min(
                    self.member_weights.get(fingerprint, 1)
                    for fingerprint in text_fingerprints
                )
                for text_fingerprints in fingerprints.tolist()
            ]
        return weights


def _compute_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the texts that have shingles, and one row of fingerprints for each."""
    words = WordBatch(texts)
    counts = np.diff(words.bounds) - _SHINGLE_WORDS + 1
    indices = np.flatnonzero(counts > 0)
    shingles = ngram_hashes(words.hashes(), _SHINGLE_WORDS)[
        ranges(words.bounds[indices], counts[indices])
    ]
    starts = lengths_to_offsets(counts[indices])[:-1]
    minhashes = np.column_stack(
        [np.minimum.reduceat(shingles * mult, starts) for mult in _HASH_MULTIPLIERS]
    )
    return indices, (splitmix64(minhashes[:, ::2]) + minhashes[:, 1::2]).view(np.int64)
