"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A generative
bag-of-hashed-n-grams model is fitted to each of the target and raw corpora. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import NOT_SPACE, WordBatch, splitmix64, split_batches
from footfall.llm.corpus import deduplicate_by_id, select_document_texts, without
from footfall.llm.crowds import FrequentFingerprints
from footfall.operators.ordered import with_running_totals
from footfall.storage.workspace import IntermediateTables

NUM_BUCKETS = 1 << 14

# A token is a run of ASCII punctuation or of other non-whitespace characters. Case is preserved.
_TOKEN_CLASSES = bytes(
    NOT_SPACE[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode(),
        b"a" * 26 + b"A" * 26 + b"9" * 10,
    ),
    np.uint8,
)
# Pseudocount added to each bucket of both models, at the scale of the target, so that rare buckets
# have a ratio near 1. In a small corpus, a document outside the target then loses at most
# 1 / _SMOOTHING_PRIOR nats per n-gram from its own contribution to the raw counts.
_SMOOTHING_PRIOR = 20
# Fixed-point scale for weighted n-gram counts. Integer sums do not depend on task order.
_PARTS = 1 << 16


def resample(
    documents: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 0,
    tolerance: float = 0.1,
) -> DataFrame:
    """Sample `k` documents to approximate the text distribution of `target`.

    Returns one row per document with `doc_id`, `n_ngrams`, `log_weight`, `draw` (the 1-based
    sampling rank) and `kept`. Both models are fitted on their full corpora. The sampling noise
    depends only on the seed and the ids, and ties are broken by the smaller id.

    `k` defaults to the number of documents whose log-likelihood under the target model is at most
    `tolerance` nats per n-gram below that under the raw model. This acts as a quality filter that
    drops little from a corpus that already resembles the target. It does not deduplicate: a text of
    five or more words is not rejected for having many duplicates.

    Texts that are null or have no tokens are never kept. Long texts are never truncated. If the
    target is empty, all weights are equal. Document ids are resolved by `deduplicate_by_id`. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(documents)
    weighted = compute_importance_weights(
        texts, compute_log_ratios(count_ngrams(target), count_ngrams(texts))
    )
    has_tokens = F.col("n_ngrams") > 0
    within_tolerance = has_tokens & (
        F.col("log_weight") >= -tolerance * F.col("n_ngrams")
    )
    with IntermediateTables() as tables:
        weighted, default_k = tables.store_and_measure(
            weighted, "weights", F.count_if(within_tolerance)
        )
        keyed = weighted.withColumn(
            "key", F.when(has_tokens, F.col("log_weight") + _gumbel_noise(seed))
        )
        ranked = with_running_totals(
            keyed, [F.desc_nulls_last("key"), "doc_id"], {"draw": F.lit(1)}
        )
    is_selected = has_tokens & (F.col("draw") <= (default_k if k is None else k))
    return ranked.select(
        "doc_id", "n_ngrams", "log_weight", "draw", is_selected.alias("kept")
    )


def filter_resampled(
    documents: DataFrame, target: DataFrame, **options: float
) -> DataFrame:
    """Return the documents selected by `resample`, preserving all columns."""
    return without(
        deduplicate_by_id(documents),
        resample(documents, target, **options).filter("NOT kept"),
    )


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition.

    Texts are weighted by `FrequentFingerprints`. Otherwise the raw model would overfit to a heavily
    duplicated text, and every copy would be rejected regardless of its quality.
    """
    texts = documents.select(F.col("text").cast("string"))
    frequent_fingerprints = FrequentFingerprints.of(texts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled_counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in split_batches(batches):
            rows, buckets = hash_ngrams(batch["text"])
            weights = np.ceil(
                frequent_fingerprints.weights(batch["text"]) * _PARTS
            ).astype(np.int64)
            np.add.at(scaled_counts, buckets, weights[rows])
        nonzero_buckets = np.flatnonzero(scaled_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "parts": scaled_counts[nonzero_buckets]}
        )

    subtotals = texts.mapInArrow(count_partition, "bucket bigint, parts bigint")
    totals = subtotals.groupBy("bucket").agg(F.sum(F.col("parts").cast("decimal(20)")))
    counts = np.zeros(NUM_BUCKETS)
    for bucket, scaled_count in totals.collect():
        counts[bucket] = int(scaled_count) / _PARTS
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of target probability to raw probability for each bucket."""
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + _SMOOTHING_PRIOR) / (expected + _SMOOTHING_PRIOR))


def compute_importance_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each text's `n_ngrams` and `log_weight`, the sum of `log_ratios` over its n-grams."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, buckets = hash_ngrams(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_ngrams": np.bincount(rows, minlength=len(batch)),
                "log_weight": np.bincount(rows, log_ratios[buckets], len(batch)).astype(
                    float
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        score_partition, "doc_id bigint, n_ngrams bigint, log_weight double"
    )


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram in a batch.

    The features are unigrams, bigrams and token shapes (the class of a token's last character). A
    bigram is hashed from the difference of its token hashes, so all bigrams of a repeated token
    share a bucket. This detects all-caps text and word repetition even in out-of-vocabulary words.
    """
    tokens = WordBatch(texts, _TOKEN_CLASSES)
    unigrams = tokens.hashes()
    rows = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
    in_same_text = rows[1:] == rows[:-1]
    bigrams = splitmix64(np.diff(unigrams)[in_same_text])
    shapes = _SHAPE_OF_BYTE[tokens.data[tokens.ends - 1]]
    buckets = np.concatenate([unigrams, shapes, bigrams]) % NUM_BUCKETS
    return np.concatenate([rows, rows, rows[1:][in_same_text]]), buckets.view(np.int64)


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from a hash of the id, so task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(-F.log(uniform))
