import random
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from footfall.llm.parity_sketches import (
    SimilarityConfig,
    compute_block_keys,
    build_folded_sketches,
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


def reference_near_duplicates(
    texts: list,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> list[tuple]:
    shingle_sets, shingle_size = [], similarity.words
    for text in texts:
        words = tuple(word.encode().lower() for word in tokenize_words(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append({words[start : start + shingle_size] for start in starts})
    group_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
            link_counts[i] += 1
            link_counts[j] += 1
    rows = zip(range(len(shingle_sets)), map(len, shingle_sets), group_ids, link_counts)
    return [row if count_links else row[:-1] for row in rows]


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"n{i}" for i in range(start, start + count))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_share_a_block_key_after_prefix_filtering(percent):
    similarity = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(0)
    for num_shared in [*range(1, 70)] * 20:
        max_difference = similarity.greatest_difference(num_shared)
        hash_pool = rng.integers(0, 1 << 64, num_shared + max_difference, np.uint64)
        num_left_only = rng.integers(max_difference + 1)
        pair = np.sort(hash_pool[: num_shared + num_left_only]), np.sort(
            hash_pool[num_left_only:]
        )
        band = min(map(len, pair)).bit_length()
        assert all(band in similarity.bands(len(hashes)) for hashes in pair)
        block_keys = [compute_block_keys(hashes, band, similarity) for hashes in pair]
        assert set.intersection(
            *(set(np.sort(keys)[num_skippable:]) for keys, num_skippable in block_keys)
        )
        assert (
            np.bitwise_count(np.bitwise_xor(*build_folded_sketches(pair))).sum()
            <= max_difference
        )


def test_thresholds_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    long_text = generate_prose(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É b",
        "é b",
        # Sharing 4/5 or 40/50 shingles exactly meets the Jaccard threshold; 39/49 is below it.
        *(make_numbered_words(0, size + 4) for size in (4, 5)),
        *(make_numbered_words(100, size + 4) for size in (40, 50)),
        *(make_numbered_words(200, size + 4) for size in (39, 49)),
        # Shingle counts on either side of a size band boundary.
        *(make_numbered_words(300, size + 4) for size in (63, 78)),
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(
            make_numbered_words(1000 + 5 * step, 54)
            for step in rng.sample(range(15), 15)
        ),
        long_text,
        apply_word_edits(long_text, 500, rng),
    ]
    expected = reference_near_duplicates(texts, count_links=True)
    groups_df = find_near_duplicate_groups(
        with_dirty_data(documents(spark, texts)), count_links=True
    )
    assert collect_sorted_rows(groups_df) == expected
    assert [group_id for _, _, group_id, _ in expected[16:26]] == [
        16,
        16,
        18,
        18,
        20,
        21,
        22,
        22,
        24,
        24,
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=90)]
)
def test_large_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    rng = random.Random(1)
    texts = [generate_prose(size, size) for size in (8, 30, 60, 66, 130)]
    texts += [
        f"{generate_prose(50)} {generate_prose(rng.randint(0, 14), 200 + n)}"
        for n in range(80)
    ]
    for _ in range(400):
        texts.append(
            apply_word_edits(rng.choice(texts[:5] * 30 + texts), rng.randint(1, 4), rng)
        )
    rng.shuffle(texts)
    texts += rng.choices(texts, k=100)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), similarity, count_links=True
    )
    assert collect_sorted_rows(groups_df) == reference_near_duplicates(
        texts, similarity, count_links=True
    )


def test_large_cluster_is_connected_with_linear_edge_count(spark, monkeypatch):
    edge_counts = []
    original_connected_components = near_duplicates.connected_components
    monkeypatch.setattr(
        near_duplicates,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connected_components(edges_df),
    )
    rng = random.Random(2)
    texts = [apply_word_edits(generate_prose(200), 1, rng) for _ in range(1500)]
    deduplicated_df = drop_near_duplicates(
        with_dirty_data(documents(spark, [*texts, None, None]))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "home") == [
        (0, "home"),
        (1500, "home"),
        (1501, "home"),
    ]
    assert edge_counts[0] < 2 * len(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, []), count_links=count_links)
        )
        == []
    )
