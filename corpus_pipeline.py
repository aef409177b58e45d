"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
contains the `labels` and `benchmark` tables. All stages but the last preserve the columns of `docs`,
whatever their names, and all return empty output for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import filter_reference_documents, read_table
from footfall.llm.decontamination import decontaminate
from footfall.llm.importance import filter_resampled
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.personal_data.spans import mask_personal_data
from footfall.llm.pieces.codec import encode_documents
from footfall.llm.pieces.vocabulary import Vocabulary
from footfall.storage.workspace import IntermediateTables, materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled as high quality.

    Drops rows with a null id or no tokens, and deduplicates by id.
    """
    return filter_resampled(
        docs, filter_reference_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts that are null or have no words are not clustered and are kept. Drops rows with a null id
    and deduplicates by id.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Drops rows with a null id and deduplicates by id.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute `n_chars`. All rows are kept and nulls are preserved."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `n_tokens` and `token_ids` for each `doc_id`. Null and empty texts have no tokens."""
    return encode_documents(docs, Vocabulary.read()).drop("checksum")


STAGES = [
    ("quality_classifier", select_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", anonymize),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = source_docs = read_table(spark, sf_dir, "documents")
    with IntermediateTables() as intermediates:
        for name, stage in cleaning_stages:
            previous_docs, docs = docs, intermediates.store(
                stage(spark, docs, sf_dir), name
            )
            if previous_docs is not source_docs:
                intermediates.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
