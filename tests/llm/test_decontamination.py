import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import decontamination, queries
from footfall.llm.corpus import SCHEMAS, read_table
from footfall.llm.decontamination import (
    PieceIndex,
    decontaminate,
    find_benchmark_matches,
    normalize_text,
)
from footfall.llm.edit_distance import (
    substring_edit_distance,
    batch_substring_edit_distances,
    build_match_masks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_dirty_data,
)
from tests.support import make_df, collect_sorted_rows


def reference_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance by evaluating the full DP matrix."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "á"]) + text[pos + rng.randint(0, 1) :]
    return text


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", min_size=1, max_size=50),
    st.text("abc", max_size=90),
    st.integers(1, 3),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text, repeats):
    assert substring_edit_distance(pattern * repeats, text) == reference_edit_distance(
        pattern * repeats, text
    )
    short_pattern = (pattern * repeats)[:64]
    match_masks = (
        np.array([build_match_masks(short_pattern)[char]], np.uint64) for char in text
    )
    assert batch_substring_edit_distances(
        np.array([len(short_pattern)]), match_masks
    ) == [reference_edit_distance(short_pattern, text)]


@pytest.mark.parametrize("percent", [0, 3, 10, 30])
def test_index_finds_all_matches_within_edit_threshold(percent):
    rng = random.Random(percent)
    items = ["".join(rng.choices("abcá", k=size)) for size in (3, 12, 30, 45, 70, 100)]
    texts = [
        "b" * rng.randint(0, 3)
        + add_typos(item, rng.randint(0, len(item) * percent // 40), rng)
        for item in items * 12
    ]
    expected = [
        (text_idx, item_idx, distance)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= len(item) * percent // 100
    ]
    assert sorted(PieceIndex(items, percent).matches(texts)) == expected


def test_matches_benchmark_items_regardless_of_case_and_position(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_CHARS", 100)
    question = "Which river flows through the old town of Zürich"
    other_item = generate_prose(30, 9)
    items = [(1, question), (1, question), (2, other_item), (None, other_item)]
    items += [(3, None), (4, ""), (5, "the")]
    texts = [
        f"{generate_prose(80_000)} {question}",
        question.upper().replace(" ", ",\n"),
        "Whch rivr flows throgh the old twn of Zürich?",
        "Whch rivr flws throgh the old twn of Zürich?",
        f"{other_item} {question} {other_item}",
        question[:24],
        question[24:],
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = with_dirty_data(documents(spark, texts))
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    assert collect_sorted_rows(find_benchmark_matches(corpus_df, benchmark_df)) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 4),
        (4, None, 0),
        (4, 1, 0),
        (4, 2, 0),
    ]
    clean_df = decontaminate(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        3,
        *range(5, len(texts)),
    ]


def test_empty_inputs_return_no_matches(spark):
    benchmark_df, empty_df = (
        make_df(spark, SCHEMAS["benchmark"], items)
        for items in ([(1, generate_prose(9))], [])
    )
    assert (
        collect_sorted_rows(find_benchmark_matches(documents(spark, []), benchmark_df))
        == []
    )
    assert (
        collect_sorted_rows(
            find_benchmark_matches(documents(spark, [generate_prose(9)]), empty_df)
        )
        == []
    )


def test_contamination_query_flags_all_exact_matches_and_few_others(spark, sample_dir):
    items = [
        normalize_text(text)
        for _, text in collect_sorted_rows(read_table(spark, sample_dir, "benchmark"))
    ]
    doc_rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    normalized_texts = {doc_id: normalize_text(text) for doc_id, text in doc_rows}
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    result_df = queries.benchmark_contamination(spark, sample_dir)
    flags_by_id = dict(collect_sorted_rows(result_df, "doc_id", "contaminated"))
    flagged_ids = {
        doc_id for doc_id, contaminated in flags_by_id.items() if contaminated
    }
    assert flags_by_id.keys() == normalized_texts.keys()
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
