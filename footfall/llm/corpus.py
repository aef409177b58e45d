"""Schemas, readers and filters for the corpus tables stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import join_lookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (1 = yes, 0 = no) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must not leak into the training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id`, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Among duplicates, the row
    whose text sorts last is kept. Texts are only shuffled if duplicate ids exist.
    """
    documents = documents.filter(F.col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    row_struct = F.struct(documents["*"])
    selected_row = F.max_by(
        row_struct, F.struct("text", F.xxhash64(F.to_json(row_struct)))
    )
    return (
        documents.groupBy("doc_id").agg(selected_row.alias("chosen")).select("chosen.*")
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null texts with empty strings and deduplicate by id."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_id(documents.select(F.col("doc_id").cast("bigint"), text))


def filter_by_doc_ids(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `doc_ids` (semi join)."""
    return join_lookup(documents, doc_ids.select("doc_id"), ["doc_id"], "semi")


def without(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `doc_ids` (anti join)."""
    return join_lookup(documents, doc_ids.select("doc_id"), ["doc_id"], "anti")


def filter_reference_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents that are labelled as high quality and not labelled as toxic."""
    return filter_by_doc_ids(
        documents, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def collect_in_shards(
    df: DataFrame, size_fn: Callable[[Row], int], max_size: int
) -> Iterator[list[Row]]:
    """Collect `df` to the driver in shards of total size at most `max_size`, one per broadcast.

    A row larger than `max_size` gets its own shard. Always yields at least one shard, possibly empty.
    """
    shard, shard_size = [], 0
    for row in df.toLocalIterator():
        if shard and shard_size + size_fn(row) > max_size:
            yield shard
            shard, shard_size = [], 0
        shard.append(row)
        shard_size += size_fn(row)
    yield shard
