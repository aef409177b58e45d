import random
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.corpus import filter_reference_documents, read_table
from footfall.llm.importance import (
    NUM_BUCKETS,
    hash_ngrams,
    filter_resampled,
    compute_log_ratios,
    resample,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    apply_word_edits,
    with_dirty_data,
)
from tests.support import collect_sorted_rows

GOOD_TEXTS = [generate_prose(200, seed) for seed in range(40)]
JUNK_TEXTS = [
    generate_prose(200, 50).upper(),
    generate_prose(200, 51).replace(" ", "$$$ "),
    "zyx " * 200,
]


def get_ngram_buckets(*texts: str | None) -> np.ndarray:
    return hash_ngrams(pa.array(texts, pa.string()))[1]


def test_ngrams_include_tokens_shapes_and_bigrams_per_document():
    row_indices, _ = hash_ngrams(pa.array(["Hi, there!!", None, "x"]))
    assert Counter(row_indices) == {0: 4 + 4 + 3, 2: 1 + 1}
    assert set(get_ngram_buckets("a b")) != set(get_ngram_buckets("b a"))


def test_resample_sums_log_ratios_and_keeps_top_k(spark):
    texts = [*GOOD_TEXTS, *JUNK_TEXTS, *EDGE_CASE_TEXTS, generate_prose(100_000, 60)]
    bucket_counts = (
        np.bincount(get_ngram_buckets(*subset), minlength=NUM_BUCKETS)
        for subset in (GOOD_TEXTS[:20], texts)
    )
    log_ratios = compute_log_ratios(*bucket_counts)
    corpus_df = documents(spark, texts)
    target_df = documents(spark, [*GOOD_TEXTS[:20], None])
    _, _, log_weights, ranks, kept_flags = zip(
        *collect_sorted_rows(resample(with_dirty_data(corpus_df), target_df, k=7))
    )
    assert log_weights == pytest.approx(
        [log_ratios[get_ngram_buckets(text)].sum() for text in texts]
    )
    assert sorted(ranks) == list(range(1, len(texts) + 1))
    assert kept_flags == tuple(rank <= 7 for rank in ranks)
    assert collect_sorted_rows(
        resample(corpus_df.coalesce(1), target_df), "doc_id", "draw"
    ) == list(enumerate(ranks))


def test_documents_are_sampled_in_proportion_to_weight(spark):
    corpus_df = documents(spark, ["left", "right"] * 20_000)
    resampled_df = resample(
        corpus_df, documents(spark, ["left", "left", "left", "right"] * 5000), k=1000
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = collect_sorted_rows(
        resampled_df.filter("kept").groupBy("log_weight").count()
    )
    assert exp(high_log_weight - low_log_weight) == pytest.approx(3, rel=0.02)
    assert low_count + high_count == 1000 and high_count / low_count == pytest.approx(
        3, rel=0.2
    )


def test_drops_junk_and_blank_texts_when_k_is_omitted(spark):
    corpus_df = with_dirty_data(documents(spark, [*GOOD_TEXTS, *JUNK_TEXTS, None, " "]))
    filtered_df = filter_resampled(corpus_df, documents(spark, GOOD_TEXTS[:20]))
    assert filtered_df.columns == corpus_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == list(
        enumerate(GOOD_TEXTS)
    )


@pytest.mark.parametrize("edits", [0, 3])
@pytest.mark.parametrize(
    "copied", [GOOD_TEXTS[-1], JUNK_TEXTS[1]], ids=["good", "junk"]
)
def test_heavy_duplication_in_corpus_does_not_change_selection(spark, copied, edits):
    rng = random.Random(0)
    good_texts = [*GOOD_TEXTS, *(generate_prose(200, seed) for seed in range(100, 660))]
    duplicates = [apply_word_edits(copied, edits, rng) for _ in range(300)]
    resampled_df = resample(
        documents(spark, [*good_texts, *JUNK_TEXTS, *duplicates]),
        documents(spark, good_texts[::2]),
    )
    expected = (
        [True] * len(good_texts)
        + [False] * len(JUNK_TEXTS)
        + [copied in GOOD_TEXTS] * len(duplicates)
    )
    assert collect_sorted_rows(resampled_df, "doc_id", "kept") == list(
        enumerate(expected)
    )


def test_duplicates_in_target_do_not_exclude_other_good_texts(spark):
    target_df = documents(spark, [*GOOD_TEXTS[:20], *[GOOD_TEXTS[0]] * 1000])
    filtered_df = filter_resampled(
        documents(spark, [*GOOD_TEXTS, *JUNK_TEXTS]), target_df
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == list(
        enumerate(GOOD_TEXTS)
    )


def test_handles_empty_corpus_or_target(spark):
    non_empty_df = documents(spark, [*GOOD_TEXTS[:2], None])
    empty_df = documents(spark, [])
    assert collect_sorted_rows(resample(empty_df, non_empty_df)) == []
    assert collect_sorted_rows(
        resample(non_empty_df, empty_df), "log_weight", "kept"
    ) == [(0, False), (0, True), (0, True)]


def test_selection_agrees_with_held_out_labels(spark, large_sample_dir):
    corpus_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    resampled_df = resample(
        corpus_df,
        filter_reference_documents(corpus_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    assert held_out_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.9


def test_keeps_good_documents_when_unlabelled_document_is_heavily_duplicated(
    spark, large_sample_dir
):
    corpus_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    corpus_df = corpus_df.select("doc_id", "text")
    held_out_df = labels_df.filter("doc_id % 2 = 1")
    original_df = (
        filter_reference_documents(corpus_df, held_out_df)
        .filter("length(text) > 1000")
        .orderBy("doc_id")
        .limit(1)
    )
    duplicate_ids_expr = f"explode(sequence(-1L, -{corpus_df.count() // 2}L)) AS doc_id"
    skewed_df = corpus_df.union(original_df.selectExpr(duplicate_ids_expr, "text"))
    resampled_df = resample(
        skewed_df,
        filter_reference_documents(corpus_df, labels_df.filter("doc_id % 2 = 0")),
    )
    assert collect_sorted_rows(
        resampled_df.filter("doc_id < 0").select("kept").distinct()
    ) == [(True,)]
    predictions_df = resampled_df.join(held_out_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    (_, junk_keep_rate), (_, good_keep_rate) = collect_sorted_rows(
        predictions_df.groupBy("quality").avg("kept")
    )
    assert junk_keep_rate < 0.05 and good_keep_rate > 0.99
