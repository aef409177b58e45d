"""Queries that apply the operators to the corpus tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import filter_reference_documents, read_table
from footfall.llm.decontamination import find_benchmark_matches
from footfall.llm.importance import resample
from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.personal_data.patterns import PATTERN_KINDS
from footfall.llm.personal_data.spans import find_personal_data
from footfall.llm.pieces.codec import encode_documents
from footfall.llm.pieces.vocabulary import Vocabulary
from footfall.llm.quality_rules import evaluate_quality, build_language_references
from footfall.llm.repeats.lempel_ziv import remove_repeated_passages
from footfall.llm.repeats.suffix_array import remove_repeated_bytes
from footfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# Allow and block rules for page URLs, by host and path.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    ids_and_matches = (
        documents.select("doc_id")
        .dropna()
        .unionByName(matches, allowMissingColumns=True)
    )
    is_match = F.col("edit_distance").isNotNull()
    closest_match = F.min(F.when(is_match, F.struct("edit_distance", "item_id")))
    return ids_and_matches.groupBy("doc_id").agg(
        F.bool_or(is_match).alias("contaminated"),
        F.count_if(is_match).alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edit_distance"].alias("edit_distance"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the reference documents of its language."""
    documents = read_table(spark, data_dir, "documents")
    references = build_language_references(
        filter_reference_documents(documents, read_table(spark, data_dir, "labels"))
    )
    return evaluate_quality(documents, references)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document against the reference documents and flag whether resampling keeps it."""
    documents = read_table(spark, data_dir, "documents")
    return resample(
        documents,
        filter_reference_documents(documents, read_table(spark, data_dir, "labels")),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by linking documents that share 80% of their 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word passages that occur earlier in the corpus."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte strings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule applied to each page's URL. Pages with no matching rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules.coalesce(1))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, Vocabulary.read(), decode=True)
    checksum_matches = F.xxhash64("decoded") == F.col("checksum")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", checksum_matches.alias("round_trip")
    )
