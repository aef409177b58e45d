"""Spark job that finds and removes every window of text that has an earlier occurrence.

An index of the whole corpus does not fit in one task, and comparing every document with every part
of the index would be quadratic. The text is therefore partitioned into blocks by content:

1. Documents are split into segments, keyed so that identical windows get the same key.
2. A segment with a unique key contains no repeats, so only the other segments are extracted.
3. These are partitioned by key into blocks of a few megabytes. For a hot key that would overflow a
   block, identical segments are deduplicated and the rest are re-segmented with longer seeds, until
   their keys differ or they are single windows.
4. Each block is indexed and searched independently. The text itself is compared, so hash collisions
   cannot affect the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    find_item_indices,
    split_batches,
)
from footfall.llm.corpus import select_document_texts
from footfall.llm.recurrences import find_duplicate_key_entries
from footfall.llm.repeats.stretches import (
    EXCERPT_SCHEMA,
    ExcerptExtractor,
    Units,
    split_into_segments,
)
from footfall.operators.skew import join_lookup
from footfall.storage.workspace import IntermediateTables, materialize

# Bytes of text in an average block, and the maximum that one key may contribute to a block.
BLOCK_BYTES = 2 << 20

_SEGMENT_DTYPE = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("start", "i4"), ("length", "i4")]
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_units bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>, kept binary"
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Defines what counts as a repeat and how repeats are found within a block."""

    # Whether texts are sequences of words or of bytes.
    units: type[Units]
    # Typical size of a unit in bytes, used to estimate the workload.
    unit_bytes: int
    window: int
    # Takes a block's texts in corpus order, their keys and the window size. Returns the starts and
    # ends of the repeats as unit offsets into the concatenated texts.
    find: Callable[[pa.Array, np.ndarray, int], tuple[np.ndarray, np.ndarray]]

    def seeds(self) -> list[int]:
        """Return increasing seed lengths, ending with the full window size."""
        margins = [self.window * 3 // 5]
        while margins[-1]:
            margins.append(margins[-1] // 4)
        return [self.window - margin for margin in margins]


def remove_repeats(documents: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return `n_units`, `n_removed`, the maximal removed `spans` and `kept` text per document."""
    if config.window < 1:
        raise ValueError("A window must be at least one unit long")
    texts = select_document_texts(documents)
    with IntermediateTables() as tables:
        segments = tables.store(_find_duplicate_segments(texts, config), "stretches")
        excerpts, total_bytes = _split_hot_keys(
            _extract_excerpts(texts.join(segments, "doc_id"), config), config, tables
        )
        known_repeats = excerpts.filter("size = 0").select("doc_id", "start", "length")
        block_repeats = _search_blocks(
            excerpts.filter("size > 0"), total_bytes // BLOCK_BYTES + 1, config
        )
        by_document = known_repeats.unionByName(block_repeats).groupBy("doc_id")
        repeats = by_document.agg(
            F.collect_list(F.struct("start", "length")).alias("repeats")
        )
        repeats = materialize(repeats, "repeats")
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        lambda batches: (
            _remove_spans(batch, config) for batch in split_batches(batches)
        ),
        _RESULT_SCHEMA,
    )


def _find_duplicate_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Collect segments with a duplicate key into `stretches`, for each document that has any."""
    seed = config.seeds()[0]

    def extract_segments(batch: pa.RecordBatch) -> np.ndarray:
        rows, starts, lengths, keys = split_into_segments(
            config.units(batch["text"]), config.window, seed
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        return np.rec.fromarrays([keys, doc_ids, starts, lengths], dtype=_SEGMENT_DTYPE)

    estimated_units = (
        texts.agg(sum_or_zero(F.octet_length("text"))).first()[0] // config.unit_bytes
    )
    duplicates = find_duplicate_key_entries(
        texts,
        extract_segments,
        _SEGMENT_DTYPE,
        2 * estimated_units // (config.window - seed + 2),
    )
    segment = F.struct("start", "length", "key")
    return duplicates.groupBy("doc_id").agg(F.collect_list(segment).alias("stretches"))


def _extract_excerpts(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = ExcerptExtractor()
        for batch in split_batches(batches):
            units = config.units(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            segments = _flatten_structs(batch["stretches"])
            yield extractor.excerpts(units, segments, doc_ids, np.zeros_like(doc_ids))

    return texts.mapInArrow(extract_from_partition, EXCERPT_SCHEMA)


def _split_hot_keys(
    excerpts: DataFrame, config: RepeatSearchConfig, tables: IntermediateTables
) -> tuple[DataFrame, int]:
    """Re-key windows so no key overflows a block. Return the excerpts and bytes to partition."""
    results, total_bytes = [], 0
    for next_seed in [*config.seeds()[1:], None]:
        excerpts, n_bytes = tables.store_and_measure(
            excerpts, "excerpts", sum_or_zero("size")
        )
        total_bytes += n_bytes
        key_sizes = excerpts.groupBy("key").agg(F.sum("size").alias("load"))
        hot_keys = key_sizes.filter(F.col("load") > BLOCK_BYTES)
        hot_keys, n_hot_keys = tables.store_and_measure(
            hot_keys, "heavy-keys", F.count("*")
        )
        if not n_hot_keys:
            results.append(excerpts)
            break
        with_load = join_lookup(excerpts, hot_keys, ["key"], "left")
        is_hot = F.col("load").isNotNull() & (F.col("size") > 0)
        results.append(with_load.filter(~is_hot).drop("load"))
        hot_excerpts = tables.store(
            _deduplicate_excerpts(with_load.filter(is_hot).drop("load")), "crowded"
        )
        if next_seed:
            results.append(hot_excerpts.filter("size = 0"))
            excerpts = _resegment_excerpts(
                hot_excerpts.filter("size > 0"), config, next_seed
            )
        else:
            results.append(hot_excerpts)
    return reduce(DataFrame.unionByName, results), total_bytes


def _resegment_excerpts(
    excerpts: DataFrame, config: RepeatSearchConfig, seed: int
) -> DataFrame:
    def resegment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extractor = ExcerptExtractor()
        # Splitting segments into single windows can expand the text by a factor of up to `window`.
        for batch in split_batches(batches, BLOCK_BYTES // config.window + 1):
            units = config.units(batch["text"])
            positions = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
            yield extractor.excerpts(
                units, split_into_segments(units, config.window, seed), *positions
            )

    return excerpts.mapInArrow(resegment_partition, EXCERPT_SCHEMA)


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep each text only on its first occurrence, like `ExcerptExtractor` but across tasks."""
    position = F.struct("doc_id", "start")
    first_occurrences = excerpts.groupBy("text").agg(F.min(position).alias("earliest"))
    is_first = position == F.col("earliest")
    updated_cols = {
        "text": F.when(is_first, F.col("text")),
        "size": F.when(is_first, F.col("size")).otherwise(0),
    }
    return (
        join_lookup(excerpts, first_occurrences, ["text"])
        .withColumns(updated_cols)
        .drop("earliest")
    )


def _search_blocks(
    excerpts: DataFrame, n_blocks: int, config: RepeatSearchConfig
) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = block["text"].combine_chunks()
        keys = block["key"].to_numpy()
        starts, ends = config.find(texts, keys, config.window)
        bounds = lengths_to_offsets(block["length"].to_numpy())
        rows = find_item_indices(bounds, starts)
        columns = {
            "doc_id": block["doc_id"].to_numpy()[rows],
            "start": (block["start"].to_numpy()[rows] + starts - bounds[rows]).astype(
                np.int32
            ),
            "length": (ends - starts).astype(np.int32),
        }
        return pa.table(columns)

    with_block = excerpts.drop("size").withColumn(
        "block", F.pmod("key", F.lit(n_blocks))
    )
    return with_block.groupBy("block").applyInArrow(
        search_block, "doc_id bigint, start int, length int"
    )


def _remove_spans(batch: pa.RecordBatch, config: RepeatSearchConfig) -> pa.RecordBatch:
    """Merge the `repeats` of each text into maximal spans and remove them."""
    units = config.units(batch["text"])
    rows, starts, lengths = _flatten_structs(batch["repeats"])
    # Pad each text by one unit so that spans from adjacent texts are not merged.
    padded_bounds = units.bounds + np.arange(len(units.bounds))
    starts, ends = merge_spans(
        padded_bounds[rows] + starts, padded_bounds[rows] + starts + lengths
    )
    rows = find_item_indices(padded_bounds, starts)
    span_bounds = np.searchsorted(starts, padded_bounds)
    starts = starts - padded_bounds[rows]
    ends = ends - padded_bounds[rows]

    kept_starts = np.sort(
        np.concatenate([units.bounds[:-1], units.bounds[rows] + ends])
    )
    kept_ends = np.sort(np.concatenate([units.bounds[1:], units.bounds[rows] + starts]))
    kept_starts, kept_ends = (
        kept_starts[kept_starts < kept_ends],
        kept_ends[kept_starts < kept_ends],
    )
    data = units.data.tobytes()
    parts = [
        data[start:end] for start, end in zip(*units.byte_spans(kept_starts, kept_ends))
    ]
    part_bounds = np.searchsorted(kept_starts, units.bounds)
    cleaned_texts = [
        units.join(parts[start:end]) for start, end in pairwise(part_bounds)
    ]

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = {
        "doc_id": batch["doc_id"],
        "n_units": np.diff(units.bounds),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
        "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
    return pa.record_batch(columns)


def _flatten_structs(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(field.to_numpy() for field in lists.flatten().flatten())
