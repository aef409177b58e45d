import random

import pytest

import corpus_pipeline
from footfall.llm.corpus import SCHEMAS
from footfall.llm.pieces.codec import decoded
from footfall.llm.pieces.vocabulary import Vocabulary
from footfall.storage import workspace
from tests.llm.corpora import (
    documents,
    generate_prose,
    apply_word_edits,
    with_dirty_data,
)
from tests.support import make_df, collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss

CLEAN_TEXTS = [
    *(generate_prose(200, seed) for seed in range(30)),
    generate_prose(20_000, 30),
]
BENCHMARK_ITEM = generate_prose(25, 99)
# The email address is synthetic.
FLAWED_TEXTS = {
    "junk": generate_prose(200, 40).replace(" ", "### "),
    "copy": CLEAN_TEXTS[0],
    "near copy": apply_word_edits(CLEAN_TEXTS[1], 2, random.Random(0)),
    "leak": f"{generate_prose(100, 41)} {BENCHMARK_ITEM} {generate_prose(100, 42)}",
    "personal": f"{generate_prose(200, 43)} ann@example.org",
    "empty": "",
    "null": None,
}
TEXTS = [*CLEAN_TEXTS, *FLAWED_TEXTS.values()]
DOC_ID_BY_FLAW = {
    flaw: doc_id for doc_id, flaw in enumerate(FLAWED_TEXTS, len(CLEAN_TEXTS))
}


def write_corpus(spark, output_dir, texts: list, benchmark_items: list) -> str:
    labels = [
        (doc_id, 1, 0) for doc_id in range(0, min(len(texts), len(CLEAN_TEXTS)), 2)
    ]
    documents(spark, texts).write.parquet(f"{output_dir}/documents.parquet")
    for name, rows in {
        "labels": labels,
        "benchmark": enumerate(benchmark_items),
    }.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), TEXTS, [BENCHMARK_ITEM]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.select_quality, ["junk", "empty", "null"]),
        (corpus_pipeline.deduplicate, ["copy", "near copy"]),
        (corpus_pipeline.drop_contaminated, ["leak"]),
    ],
)
def test_filter_stage_drops_expected_documents_and_preserves_schema(
    spark, corpus_dir, stage, dropped
):
    corpus_df = with_dirty_data(documents(spark, TEXTS))
    filtered_df = stage(spark, corpus_df, corpus_dir)
    dropped_ids = [DOC_ID_BY_FLAW[flaw] for flaw in dropped]
    assert filtered_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, text in enumerate(TEXTS) if doc_id not in dropped_ids
    ]


def test_anonymize_and_tokenize_preserve_all_documents(spark, corpus_dir):
    corpus_df = with_dirty_data(documents(spark, TEXTS))
    masked_df = corpus_pipeline.anonymize(spark, corpus_df, corpus_dir)
    assert masked_df.dtypes == corpus_df.dtypes
    length_checks = collect_sorted_rows(
        masked_df.selectExpr("n_chars <=> length(text)")
    )
    assert length_checks == [(True,)] * corpus_df.count()
    token_counts = collect_sorted_rows(
        corpus_pipeline.tokenize(spark, corpus_df, corpus_dir), "doc_id", "n_tokens"
    )
    assert [bool(count) for _, count in token_counts] == [bool(text) for text in TEXTS]


def test_pipeline_produces_clean_tokens_despite_executor_loss(
    spark, corpus_dir, monkeypatch
):
    original_scratch_folder = workspace.scratch_folder

    def scratch_folder_with_executor_loss(session, purpose):
        simulate_executor_loss(spark)
        return original_scratch_folder(session, purpose)

    monkeypatch.setattr(workspace, "scratch_folder", scratch_folder_with_executor_loss)
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_rows(
        tokens_df.select("doc_id", decoded("token_ids", Vocabulary.read()))
    ) == [
        *enumerate(CLEAN_TEXTS),
        (DOC_ID_BY_FLAW["personal"], f"{generate_prose(200, 43)} [EMAIL]"),
    ]


def test_pipeline_returns_no_rows_for_empty_inputs(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
