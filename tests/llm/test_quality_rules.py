import random
import re
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.corpus import filter_reference_documents, read_table
from footfall.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_dirty_data,
    tokenize_words,
)
from tests.support import evaluate, sort_rows, get_physical_plan, collect_sorted_rows


def reference_base_metrics(text: str | None) -> tuple:
    text, words = text or "", tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_starts = (
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    )
    num_repeated_words = len(
        {start + offset for start in repeated_starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def distance(p_counts: list[int], q_counts: list[int]) -> float:
    def entropy(probs):
        return -sum(prob * log2(prob) for prob in probs if prob)

    p, q = (
        [count / sum(counts) for count in counts] for counts in (p_counts, q_counts)
    )
    return sqrt(
        abs(entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2)
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        documents(spark, [generate_prose(500, seed) for seed in range(20)]), 10
    )


def test_jensen_shannon_distance_matches_reference(spark):
    pairs = [[[1, 2], [3, 6]], [[5, 0], [0, 2]], [[9, 1, 0, 0], [2, 2, 2, 0]]]
    actual = evaluate(
        spark,
        lambda pair: jensen_shannon_distance(pair[0], pair[1]),
        pairs,
        "array<array<int>>",
    )
    assert actual == pytest.approx([0, 1, distance(*pairs[2])])


def test_language_references_count_character_classes_and_common_words(spark):
    corpus_df = documents(spark, ["The b, the A!", "a (1) #", None])
    corpus_df = corpus_df.union(documents(spark, ["42"], lang="xx"))
    assert collect_sorted_rows(
        build_language_references(corpus_df, common_words=1)
    ) == [
        ("en", [5, 7, 2, 1, 1, 1, 2, 1], ["a"], [2, 3]),
        ("xx", [0, 0, 0, 2, 0, 0, 0, 0], None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randint(0, 300))) for _ in range(60)
    ]
    unique_words = [f"n{i}" for i in range(45)]
    texts += [*EDGE_CASE_TEXTS, "x " * 5, "x " * 6, f"{generate_prose(30_000)}\n" * 2]
    texts += [" ".join(unique_words[:size] + unique_words[:5]) for size in (44, 45)]
    corpus_df = with_dirty_data(documents(spark, texts))
    quality_df = evaluate_quality(corpus_df, references)
    assert collect_sorted_rows(quality_df, *quality_df.columns[:7]) == sort_rows(
        (row.doc_id, *reference_base_metrics(row.text)) for row in corpus_df.collect()
    )


def test_rejects_divergent_text_unless_too_short_to_assess(spark, references):
    good_text = generate_prose(300, 99)
    keywords = " ".join(word for word in tokenize_words(good_text) if len(word) > 5)
    texts = [
        good_text,
        good_text.upper(),
        good_text.replace(" ", "### "),
        keywords,
        generate_prose(12).upper(),
        "a",
        None,
    ]
    corpus_df = documents(spark, texts)
    kept_flags = [
        is_kept
        for _, is_kept in collect_sorted_rows(
            evaluate_quality(corpus_df, references), "doc_id", "kept"
        )
    ]
    assert kept_flags == [True, False, False, False, True, False, False]

    unknown_lang_df = evaluate_quality(
        corpus_df.withColumn("lang", F.lit(None).cast("string")), references
    )
    passing_rows = collect_sorted_rows(
        unknown_lang_df.where("kept"), "doc_id", "word_distance"
    )
    assert passing_rows == [(0, None), (3, None), (4, None)]


def test_handles_empty_corpus_or_references(spark, references):
    assert collect_sorted_rows(evaluate_quality(documents(spark, []), references)) == []
    quality_df = evaluate_quality(
        documents(spark, [generate_prose(200)]), references.limit(0)
    )
    assert collect_sorted_rows(
        quality_df, "kept", "character_distance", "word_distance"
    ) == [(True, None, None)]


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    corpus_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    references_df = build_language_references(
        filter_reference_documents(corpus_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = evaluate_quality(corpus_df, references_df).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.9


def test_physical_plan_has_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas", plan)
