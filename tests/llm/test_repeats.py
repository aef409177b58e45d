import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.arrays import ByteBatch, WordBatch
from footfall.llm.corpus import read_table
from footfall.llm.repeats import blocks
from footfall.llm.repeats.lempel_ziv import long_factors, remove_repeated_passages
from footfall.llm.repeats.stretches import split_into_segments
from footfall.llm.repeats.suffix_array import (
    remove_repeated_bytes,
    repeated_strings,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    apply_word_edits,
    with_dirty_data,
    tokenize_words,
)
from tests.support import collect_sorted_rows

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def reference_repeat_masks(sequences: list, window: int) -> list[bytearray]:
    """Return a mask per sequence, with 1 at each position covered by a previously seen window."""
    seen = set()
    masks = [bytearray(len(sequence)) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start in range(len(sequence) - window + 1):
            if (ngram := sequence[start : start + window]) in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(ngram)
    return masks


def reference_remove_repeats(sequences: list, window: int, join_fn) -> list[tuple]:
    return [
        (
            doc_id,
            len(sequence),
            sum(mask),
            [match.span() for match in re.finditer(b"\1+", mask)],
            join_fn(
                unit for unit, is_repeated in zip(sequence, mask) if not is_repeated
            ),
        )
        for doc_id, (sequence, mask) in enumerate(
            zip(sequences, reference_repeat_masks(sequences, window))
        )
    ]


def by_words(texts: list, window: int = 20) -> list[tuple]:
    return reference_remove_repeats(
        [tuple(tokenize_words(text)) for text in texts], window, " ".join
    )


def by_bytes(texts: list, window: int = 100) -> list[tuple]:
    return reference_remove_repeats(
        [(text or "").encode() for text in texts], window, bytes
    )


parametrize_dedup_methods = pytest.mark.parametrize(
    ("remove", "expected"),
    [(remove_repeated_passages, by_words), (remove_repeated_bytes, by_bytes)],
)


def spans_to_mask(spans: tuple[np.ndarray, np.ndarray], size: int) -> bytearray:
    mask = bytearray(size)
    for start, end in zip(*spans):
        mask[start:end] = b"\1" * (end - start)
    return mask


@deterministic_settings
@given(st.text("ab\0", max_size=120), st.integers(1, 40))
def test_suffix_array_is_sorted_to_given_depth(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text.encode() * 2, np.uint8), depth)
    prefixes = [
        (text * 2)[start : start + depth].ljust(depth, "\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(2 * len(text))) and prefixes == sorted(
        prefixes
    )


@deterministic_settings
@given(
    st.lists(st.text("aaab", min_size=14, max_size=30), min_size=1), st.integers(1, 14)
)
def test_suffix_array_and_lempel_ziv_find_all_repeats_in_block(texts, window):
    texts = [*texts, "c" * 14]
    expected = b"".join(reference_repeat_masks(texts, window))
    keys = np.zeros(len(texts), int)
    assert (
        spans_to_mask(repeated_strings(pa.array(texts), keys, window), len(expected))
        == expected
    )
    spaced_texts = pa.array(map(" ".join, texts))
    assert (
        spans_to_mask(long_factors(spaced_texts, keys, window), len(expected))
        == expected
    )


@deterministic_settings
@given(
    st.lists(st.text("aab", max_size=30), min_size=1),
    st.integers(1, 5),
    st.integers(0, 7),
)
def test_segment_with_internal_repeat_shares_key_with_another_segment(
    texts, seed_length, extra_length
):
    segment_rows = zip(
        *split_into_segments(
            ByteBatch(pa.array(texts)), seed_length + extra_length, seed_length
        )
    )
    segments = {
        (key, texts[row][start : start + length])
        for row, start, length, key in segment_rows
    }
    for key, segment in segments:
        if any(reference_repeat_masks([segment], seed_length + extra_length)[0]):
            assert sum(key == other_key for other_key, _ in segments) > 1


def test_finds_repeat_spanning_two_lempel_ziv_factors():
    texts = pa.array(["a b c d x", "y c d e z", "a b c d e f"])
    assert list(zip(*long_factors(texts, np.zeros(3), 3))) == [(10, 14), (12, 15)]


@deterministic_settings
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 8),
    st.integers(0, 7),
)
def test_segments_cover_each_window_once_with_content_defined_key(
    texts, seed_length, extra_length
):
    texts, window, key_by_content, positions = (
        [*texts, "a" * 600],
        seed_length + extra_length,
        {},
        [],
    )
    for row, start, length, key in zip(
        *split_into_segments(ByteBatch(pa.array(texts)), window, seed_length)
    ):
        for pos in range(start, start + length - window + 1):
            assert key_by_content.setdefault(texts[row][pos : pos + window], key) == key
            positions.append((row, pos))
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


@parametrize_dedup_methods
def test_duplicates_edits_and_edge_cases_match_brute_force(spark, remove, expected):
    rng = random.Random(1)
    original = generate_prose(300)
    words = tokenize_words(original)
    texts = [
        *EDGE_CASE_TEXTS,
        apply_word_edits(original, 6, rng),
        original,
        original,
        "\n\t".join(words),
        " ".join(words[:19]),
        " ".join(words[:20]),
        original.encode()[:99].decode(errors="ignore"),
        "é" * 700,
        "la " * 900,
        "once " * 21,
        "x" * 101,
        generate_prose(40, 2) + " " + generate_prose(40, 2),
        " ".join(
            [
                generate_prose(30_000, 3),
                original,
                generate_prose(20_000, 4),
                generate_prose(5000, 3),
            ]
        ),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted_rows(
        remove(with_dirty_data(documents(spark, texts)))
    ) == expected(texts)


@parametrize_dedup_methods
@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_exceeding_block_size_are_split_into_single_windows(
    spark, monkeypatch, remove, expected
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30)
    texts = [
        f"{generate_prose(5, n)} {generate_prose(12)} {generate_prose(5, -n)}"
        for n in range(1, 25)
    ]
    assert collect_sorted_rows(remove(documents(spark, texts), 11)) == expected(
        texts, 11
    )


def test_passage_shared_by_all_documents_does_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    texts = [
        f"{generate_prose(20, n)} {generate_prose(12)} {generate_prose(20, 5000 + n)}"
        for n in range(1, 2000)
    ]

    def find_repeats_with_size_check(block, keys, window):
        assert block.nbytes < 3 * 20_000
        return long_factors(block, keys, window)

    search_config = blocks.RepeatSearchConfig(
        WordBatch, 6, 20, find_repeats_with_size_check
    )
    removed_counts_df = blocks.remove_repeats(
        documents(spark, texts), search_config
    ).select("doc_id", "n_removed")
    assert collect_sorted_rows(removed_counts_df) == [
        (row[0], row[2]) for row in by_words(texts)
    ]


@parametrize_dedup_methods
def test_empty_input_returns_no_rows(spark, remove, expected):
    assert collect_sorted_rows(remove(documents(spark, []))) == expected([])


def test_repeated_bytes_query_matches_brute_force_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, data_dir)) == [
        (*counts, len(spans), sha256(remaining_bytes).hexdigest())
        for *counts, spans, remaining_bytes in by_bytes(texts)
    ]
