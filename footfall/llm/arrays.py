"""NumPy and Arrow helpers for vectorized processing of text batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte lookup table: 0 for ASCII whitespace, 1 otherwise.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_THRESHOLD = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly `target_bytes` of `text`. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling at most `limit` excluding its first item."""
    chunk_ids = np.cumsum(sizes + 1, dtype=np.int64) // limit
    return pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(sizes)])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to uint64 values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of `width` values."""
    return reduce_windows(
        values.astype(np.uint64), width, lambda left, right: splitmix64(left) + right
    )


class ByteBatch:
    """A batch of texts flattened into one byte sequence. Text `i` starts at byte `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten(texts)

    def hashes(self) -> np.ndarray:
        return self.data

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    @staticmethod
    def join(parts: list[bytes]) -> bytes:
        return b"".join(parts)


class WordBatch:
    """A batch of texts flattened into one word sequence. Text `i` starts at word `bounds[i]`.

    `byte_classes` maps each byte value to a class. A word is a run of bytes of the same nonzero class.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes = NOT_SPACE):
        self.data, text_offsets = flatten(texts)
        class_ids = np.frombuffer(
            self.data.tobytes().translate(byte_classes) + b"\0", np.uint8
        )
        is_boundary = run_start_mask(class_ids)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word that is stable across batches."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        first_block = blocks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_block + lengths.view(np.uint64) * 0x9E3779B97F4A7C15)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            bytes_left = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] + block)
            pending = pending[bytes_left > 8]
        for i in pending:
            digest = blake2b(
                self.data[self.starts[i] : self.ends[i]], digest_size=8
            ).digest()
            hashes[i] = int.from_bytes(digest)
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct words and each word's index into them."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = unflatten(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word spans to byte spans in `data`."""
        return self.starts[starts], self.ends[ends - 1]

    @staticmethod
    def join(parts: list[bytes]) -> bytes:
        """Join the words of all parts with single spaces."""
        return b" ".join(b" ".join(parts).split())
