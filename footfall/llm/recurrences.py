"""Duplicate detection over a large set of mostly unique keys.

Duplicate searches extract a key every few words of a corpus, and nearly all of those are unique.
The keys are shuffled as packed arrays, and only the duplicates are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import flatten, run_start_mask, split_batches, unflatten

# Approximate number of entries packed per chunk, and compared at a time by one task.
SHARD_ENTRIES = 1 << 19


def find_duplicate_key_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    entry_dtype: np.dtype,
    expected_entries: int,
) -> DataFrame:
    """Return a row for each entry that shares its `key` with another entry.

    `extract_entries` turns a batch of `texts` into integer records of type `entry_dtype`. Their
    `key` is a 64-bit hash, returned without its lowest bit because that bit flags duplicates within
    a chunk. Only one entry per flagged key has to be compared with other chunks. The rest are
    salted across shards, so even a key found in most texts does not cause skew.
    """
    n_shards = expected_entries // SHARD_ENTRIES + 1

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_entries(map(extract_entries, split_batches(batches))):
            keys = entries["key"] >> 1
            is_duplicate, is_redundant = _find_duplicate_keys(keys)
            entries["key"] = keys << 1 | is_duplicate
            shard_ids = (keys + is_redundant * np.arange(len(keys))) % n_shards
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
            bounds = np.append(shard_starts, len(order))
            fields = {
                name: unflatten(entries[name][order], bounds)
                for name in entry_dtype.names
            }
            yield pa.record_batch({"shard": shard_ids[order[shard_starts]], **fields})

    def select_duplicates(shard: pa.Table) -> pa.Table:
        fields = {
            name: flatten(shard[name].combine_chunks())[0].view(entry_dtype[name])
            for name in entry_dtype.names
        }
        is_flagged, fields["key"] = fields["key"] & 1 == 1, fields["key"] >> 1
        is_duplicate = is_flagged | _find_duplicate_keys(fields["key"])[0]
        return pa.table({name: values[is_duplicate] for name, values in fields.items()})

    packed_schema = ", ".join(
        ["shard bigint", *(f"{name} binary" for name in entry_dtype.names)]
    )
    output_schema = pa.schema(
        (name, pa.from_numpy_dtype(entry_dtype[name])) for name in entry_dtype.names
    )
    by_shard = texts.mapInArrow(pack_shards, packed_schema).groupBy("shard")
    return by_shard.applyInArrow(select_duplicates, from_arrow_schema(output_schema))


def _buffer_entries(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch)
        if size >= SHARD_ENTRIES:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    redundant_positions = np.flatnonzero(~run_start_mask(keys[order]))
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[redundant_positions]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[redundant_positions - 1]] = True
    return is_duplicate, is_redundant
