import random

import pyarrow as pa
import pytest

from footfall.llm.crowds import FrequentFingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    apply_word_edits,
)


def compute_weights(spark, texts: list) -> list[float]:
    fingerprints = FrequentFingerprints.of(documents(spark, texts).select("text"))
    return fingerprints.weights(pa.array(texts, pa.string())).tolist()


def test_duplicate_group_weight_is_capped_at_one_thousandth_of_corpus(spark):
    texts = (
        [generate_prose(30, 1)] * 1000
        + [generate_prose(30, 2)] * 3
        + [generate_prose(30, n) for n in range(3, 2000)]
    )
    assert compute_weights(spark, texts) == pytest.approx([0.003] * 1000 + [1] * 2000)


def test_near_duplicates_are_downweighted_as_one_group(spark):
    rng = random.Random(0)
    original = generate_prose(200)
    assert (
        sum(
            compute_weights(
                spark, [apply_word_edits(original, 4, rng) for _ in range(1000)]
            )
        )
        < 5
    )


@pytest.mark.parametrize(
    "others", [[], [generate_prose(50_000)] * 2], ids=["alone", "beside a crowd"]
)
def test_texts_without_shingles_keep_full_weight(spark, others):
    short_texts = [*EDGE_CASE_TEXTS[:4], "just these four words"] * 2
    assert compute_weights(spark, [*short_texts, *others]) == [1] * len(short_texts) + [
        0.5
    ] * len(others)
    assert FrequentFingerprints({0: 0.5}).weights(pa.array(short_texts)).tolist() == [
        1
    ] * len(short_texts)


def test_empty_corpus_returns_no_weights(spark):
    assert compute_weights(spark, []) == []
