"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, at least one
piece must match exactly. All pieces are searched for in a single pass, and the text around each hit
is verified with Myers' algorithm.

Short pieces produce many false positives, so each hit is first verified against a small group of
neighbouring pieces. By the same principle, this loses no matches: at least one group must match
with fewer edits than it has pieces. See Navarro and Baeza-Yates, "Very Fast and Simple Approximate
String Matching" (1999).
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    lengths_to_offsets,
    code_points,
    merge_spans,
    find_item_indices,
    ranges,
    split_batches,
)
from footfall.llm.corpus import (
    deduplicate_by_id,
    collect_in_shards,
    select_document_texts,
    without,
)
from footfall.llm.edit_distance import (
    substring_edit_distance,
    batch_substring_edit_distances,
    build_match_masks,
)

# Characters of benchmark text per broadcast shard. Each shard requires one scan of the corpus.
SHARD_CHARS = 1 << 20

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_PIECES_PER_GROUP = 4
# Group verification uses only the first 64 characters, mapped onto an alphabet of this size. Both
# approximations can only lower the distance, so neither causes false negatives.
_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 1 << 16


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_chars: int = 16,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `edit_distance` for each benchmark item found in a document.

    `benchmark` must have an integer `item_id` and a `text` column. Both sides are normalized with
    `normalize_text`. An item matches if its edit distance to some substring of the document is at
    most `error_percent` percent of the item's length, rounded down. There are no false negatives.
    Items with null text or fewer than `min_chars` characters are skipped, as they are not evidence
    of contamination. Items that share an id, including null, are reported once with their minimum
    distance.

    Null document text is treated as empty, and long texts are never truncated. Document ids are
    resolved by `deduplicate_by_id`. Other columns are ignored. The result is empty if either input
    is empty.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("The error percentage must be from 0 to 99")
    texts = select_document_texts(documents)
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    shard_matches = []
    for shard in collect_in_shards(items, lambda item: len(item.text) + 1, SHARD_CHARS):
        normalized = ((item.item_id, normalize_text(item.text)) for item in shard)
        valid_items = [
            item
            for item in dict.fromkeys(normalized)
            if len(item[1]) >= max(min_chars, 1)
        ]
        shard_matches.append(_match_items(texts, valid_items, error_percent))
    matches = reduce(DataFrame.unionByName, shard_matches).groupBy("doc_id", "item_id")
    return matches.agg(F.min("edit_distance").alias("edit_distance"))


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_matches`, preserving all columns."""
    return without(
        deduplicate_by_id(documents),
        find_benchmark_matches(documents, benchmark, **options),
    )


def normalize_text(text: str) -> str:
    """Case-fold the text and collapse each run of ASCII punctuation or whitespace to one space."""
    return b" ".join(
        text.casefold().encode().translate(_PUNCTUATION_AS_SPACE).split()
    ).decode()


def _match_items(
    texts: DataFrame, items: list[tuple[int, str]], error_percent: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not broadcast_items.value:
            return
        item_ids, item_texts = zip(*broadcast_items.value)
        index = PieceIndex(item_texts, error_percent)
        item_ids = pa.array(item_ids, pa.int64())
        for batch in split_batches(batches):
            matches = list(
                index.matches(
                    [normalize_text(text) for text in batch["text"].to_pylist()]
                )
            )
            rows, item_indices, distances = np.array(matches, np.int64).reshape(-1, 3).T
            columns = [
                batch["doc_id"].take(rows),
                item_ids.take(item_indices),
                distances,
            ]
            yield pa.record_batch(columns, ["doc_id", "item_id", "edit_distance"])

    return texts.mapInArrow(
        search_partition, "doc_id bigint, item_id bigint, edit_distance bigint"
    )


class PieceIndex:
    """Aho-Corasick index over the pieces of one or more benchmark items."""

    def __init__(self, items: Sequence[str], error_percent: int):
        self._items = items
        self._budgets = [len(item) * error_percent // 100 for item in items]
        postings = defaultdict(list)
        groups = []
        patterns = []
        for item_idx, (item, max_edits) in enumerate(zip(items, self._budgets)):
            offsets = _even_split_offsets(len(item), max_edits + 1)
            for first, last in pairwise(
                _even_split_offsets(max_edits + 1, max_edits // _PIECES_PER_GROUP + 1)
            ):
                for start, end in pairwise(offsets[first : last + 1]):
                    postings[item[start:end]].append((len(groups), end))
                patterns.append(item[offsets[first] : offsets[last]][:64])
                groups.append(
                    (item_idx, offsets[first], len(patterns[-1]), last - first - 1)
                )

        self._groups = np.array(groups)
        self._masks = np.zeros((len(groups), _ALPHABET_SIZE), np.uint64)
        for row, pattern in zip(self._masks, patterns):
            masks = build_match_masks(
                ord(character) % _ALPHABET_SIZE for character in pattern
            )
            row[list(masks)] = np.array(list(masks.values()), np.uint64)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_bounds = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_idx)
        self._automaton.make_automaton()

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each match within the edit budget."""
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for item_indices, starts, hits in self._promising_hits("\n".join(texts)):
            rows = find_item_indices(text_offsets, hits)
            for row, item, start in zip(
                rows, item_indices, starts - text_offsets[rows]
            ):
                candidates[row, item].add(start)

        for (row, item_idx), starts in candidates.items():
            item, max_edits, starts = (
                self._items[item_idx],
                self._budgets[item_idx],
                np.array([*starts]),
            )
            spans = merge_spans(
                np.maximum(starts - max_edits, 0), starts + len(item) + max_edits
            )
            windows = [texts[row][start:end] for start, end in zip(*spans)]
            distance = min(
                0 if item in window else substring_edit_distance(item, window)
                for window in windows
            )
            if distance <= max_edits:
                yield row, item_idx, distance

    def _promising_hits(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item indices, item starts, piece ends) for hits that pass group verification."""
        symbols = (code_points(text) % _ALPHABET_SIZE).astype(np.uint8)
        posting_counts = np.diff(self._use_bounds)
        occurrences = self._automaton.iter(text)
        while hit_batch := list(
            islice(occurrences, _HIT_BATCH_SIZE // posting_counts.max() + 1)
        ):
            hits, pieces = np.array(hit_batch).T
            groups, piece_ends = self._uses[
                ranges(self._use_bounds[pieces], posting_counts[pieces])
            ].T
            hits = np.repeat(hits, posting_counts[pieces])
            starts = hits + 1 - piece_ends
            item_indices, offsets, lengths, max_edits = self._groups[groups].T
            window_starts, mask_offsets = (
                starts + offsets - max_edits,
                groups * _ALPHABET_SIZE,
            )
            match_masks = (
                self._masks.take(
                    mask_offsets + symbols.take(window_starts + step, mode="clip")
                )
                for step in range((lengths + 2 * max_edits).max())
            )
            is_candidate = (
                batch_substring_edit_distances(lengths, match_masks) <= max_edits
            )
            yield item_indices[is_candidate], starts[is_candidate], hits[is_candidate]


def _even_split_offsets(length: int, parts: int) -> list[int]:
    return [length * part // parts for part in range(parts + 1)]
