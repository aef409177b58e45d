"""Group near-duplicate documents using an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each set is bucketed by its rarest sketch blocks. By the pigeonhole principle, any two similar
   sets share a bucket in the size band of the smaller one.
3. Each set takes the most central set in its buckets as its pivot (the `home` column) and is
   verified against it. This connects a group of near-duplicates with one comparison per member,
   regardless of group size.
4. A set that is not similar to its pivot, or shares a bucket with the members of another pivot's
   group, becomes a probe (`is_guest`) of the respective group. Probes are compared with group
   members in tiles of bounded size, which emit only the links needed for connectivity.

Every similar pair ends up connected without enumerating all pairs in a group. When counting links,
every member also probes its own group, and each tile emits one count per set.
"""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import sum_or_zero
from footfall.llm.arrays import split_batches
from footfall.llm.corpus import deduplicate_by_id, select_document_texts, without
from footfall.llm.parity_sketches import (
    SimilarityConfig,
    find_all_links,
    compute_block_keys,
    build_shingle_sets,
    find_spanning_links,
)
from footfall.llm.recurrences import find_duplicate_key_entries
from footfall.operators.graphs import connected_components
from footfall.operators.skew import HotKeys, join_lookup, salted_join
from footfall.storage.workspace import IntermediateTables, materialize

# Approximate number of shingles on each side of a tile. Each set counts as at least _MIN_LOAD.
TILE_SHINGLES = 1 << 17
_MIN_LOAD = 256

_BLOCK_DTYPE = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("band", "i1"), ("spare", "i4")]
)


class _CandidateGroups(NamedTuple):
    """Shingle sets grouped by pivot (`home`).

    `residents` holds each group's members, `visitors` its probes from other groups, and `hot_homes`
    the skewed pivot keys. Any two similar sets share a group in which at least one is a member.
    """

    residents: DataFrame
    visitors: DataFrame
    hot_homes: HotKeys


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its group's smallest id).

    Text is split on ASCII whitespace, and ASCII letters are lowercased. Each document is
    represented by the set of its 64-bit shingle hashes; a text with too few words forms a single
    shingle. Two documents are linked if their Jaccard similarity is at or above the threshold, and
    groups are the connected components of those links.

    `count_links` adds `n_links`, the exact number of other documents directly linked to each one.
    Identical sets are counted without comparison. Distinct sets in a group are compared pairwise,
    which is distributed across tasks but quadratic in the group size.

    Texts that are null or have no words get an empty set and no links. Long texts are never
    truncated. Document ids are resolved by `deduplicate_by_id`. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_document_texts(documents)
    with IntermediateTables() as tables:
        summaries = _summarize_shingle_sets(texts, similarity)
        summaries, total_shingles = tables.store_and_measure(
            summaries, "sets", sum_or_zero("n_shingles")
        )
        canonical_ids = summaries.groupBy("digest").agg(F.min("doc_id").alias("node"))
        doc_nodes = tables.store(
            salted_join(summaries, canonical_ids, ["digest"]).drop("digest"), "members"
        )
        canonical_texts = without(
            texts, doc_nodes.filter("doc_id <> node OR n_shingles = 0")
        )

        shared_blocks = tables.store(
            _find_shared_blocks(canonical_texts, similarity, total_shingles), "blocks"
        )
        candidates = _build_candidate_groups(texts, shared_blocks, similarity, tables)
        links = _find_verified_links(candidates, similarity, tables)
        groups = salted_join(doc_nodes, connected_components(links), ["node"], "left")
        columns = [
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        ]
        if count_links:
            counts = _count_links_per_node(doc_nodes, candidates, similarity, tables)
            groups = HotKeys.of(doc_nodes, ["node"]).join(groups, counts)
            columns.append("n_links")
        return materialize(groups.select(*columns), "groups")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(documents, similarity)
    return without(
        deduplicate_by_id(documents), groups.filter("doc_id <> component_id")
    )


def _summarize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the size and digest of each shingle set. Each empty set gets a unique digest."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = list(build_shingle_sets(batch["text"], similarity.words))
            digests = [
                (
                    blake2b(shingles, digest_size=16).digest()
                    if len(shingles)
                    else b"%d" % doc_id
                )
                for shingles, doc_id in zip(sets, batch["doc_id"].to_pylist())
            ]
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests], ["doc_id", "size", "digest"]
            )

    summaries = texts.mapInArrow(
        summarize_partition, "doc_id bigint, size bigint, digest binary"
    )
    return summaries.withColumnRenamed("size", "n_shingles")


def _find_shared_blocks(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return the sketch blocks that occur in more than one set."""

    def extract_blocks(batch: pa.RecordBatch) -> np.ndarray:
        keys, sketch_metadata = [], []
        sets = build_shingle_sets(batch["text"], similarity.words)
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), sets):
            for band in similarity.bands(len(shingles)):
                blocks, n_skippable = compute_block_keys(shingles, band, similarity)
                keys.append(blocks)
                sketch_metadata.append((doc_id, band, n_skippable))
        block_metadata = np.repeat(
            sketch_metadata, [len(blocks) for blocks in keys], axis=0
        )
        return np.rec.fromarrays(
            [np.concatenate(keys), *block_metadata.T], dtype=_BLOCK_DTYPE
        )

    return find_duplicate_key_entries(
        texts, extract_blocks, _BLOCK_DTYPE, total_shingles
    )


def _build_candidate_groups(
    texts: DataFrame,
    shared_blocks: DataFrame,
    similarity: SimilarityConfig,
    tables: IntermediateTables,
) -> _CandidateGroups:
    """Assign each set a pivot and the other groups it must probe.

    `joined_to` is the pivot's id if the set is similar to its pivot, and the set's own id otherwise.
    """
    hot_blocks = HotKeys.of(shared_blocks, ["key"])
    entries = tables.store(_select_rarest_blocks(shared_blocks, hot_blocks), "entries")
    pivots = tables.store(_assign_pivots(entries, hot_blocks), "homes")
    hot_pivots = HotKeys.of(pivots, ["home"])
    assigned_texts = join_lookup(texts, pivots.select("doc_id", "home"), ["doc_id"])
    sets = tables.store(_with_shingles(assigned_texts, similarity), "shingles")

    pivot_pairs = hot_pivots.join(
        sets, sets.selectExpr("doc_id AS home", "shingles AS theirs")
    )
    total = F.size("shingles").cast("bigint") + F.size("theirs")
    is_similar = similarity.allows(
        total - 2 * F.size(F.array_intersect("shingles", "theirs")), total
    )
    joined_to = (
        F.when(is_similar, F.col("home")).otherwise(F.col("doc_id")).alias("joined_to")
    )
    members = tables.store(
        pivot_pairs.select("doc_id", "home", joined_to, "shingles"), "residents"
    )
    tables.release(shared_blocks, sets)

    probes = _assign_probes(entries.join(pivots, "doc_id"), hot_blocks)
    return _CandidateGroups(
        members, probes.join(members.drop("home"), "doc_id"), hot_pivots
    )


def _find_verified_links(
    candidates: _CandidateGroups,
    similarity: SimilarityConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return enough verified (`source`, `target`) links to connect every pair of similar sets."""
    members, external_probes, hot_pivots = candidates
    probes = members.filter("joined_to <> home").unionByName(external_probes)
    tiles = _assign_tiles(members, tables.store(probes, "guests"), hot_pivots)
    pivot_links = members.selectExpr("doc_id AS source", "joined_to AS target")
    return pivot_links.unionByName(_find_links_in_tiles(tiles, similarity))


def _count_links_per_node(
    doc_nodes: DataFrame,
    candidates: _CandidateGroups,
    similarity: SimilarityConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return `n_links` per `node`. The count applies to every document with that shingle set."""
    members, external_probes, hot_pivots = candidates
    copy_counts = doc_nodes.groupBy(F.col("node").alias("doc_id")).agg(
        F.count("*").alias("copies")
    )
    all_sets = members.withColumn("at_home", F.lit(True)).unionByName(
        external_probes.withColumn("at_home", F.lit(False))
    )
    probes = tables.store(all_sets.join(copy_counts, "doc_id"), "guests")
    tile_counts = _count_links_in_tiles(
        _assign_tiles(probes.filter("at_home"), probes, hot_pivots), similarity
    )
    counts = tile_counts.unionByName(
        copy_counts.selectExpr("doc_id AS node", "copies - 1 AS n_links")
    )
    return tables.store(
        counts.groupBy("node").agg(F.sum("n_links").alias("n_links")), "counts"
    )


def _select_rarest_blocks(shared_blocks: DataFrame, hot_blocks: HotKeys) -> DataFrame:
    """Select each set's rarest blocks as bucket keys. `centrality` is their total frequency."""
    counted = hot_blocks.join(
        shared_blocks, shared_blocks.groupBy("key").count()
    ).repartition("doc_id")
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("count"), "key"
    )
    rarest_blocks = counted.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter("rank > spare")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return rarest_blocks.select("key", "doc_id", centrality.alias("centrality"))


def _assign_pivots(entries: DataFrame, hot_blocks: HotKeys) -> DataFrame:
    """For each set that shares a bucket, return the most central set in its buckets, with rank."""
    rank = F.struct("centrality", "doc_id")
    buckets = entries.groupBy("key").agg(
        F.max(rank).alias("centre"), F.count("*").alias("sets")
    )
    matched = hot_blocks.join(entries, buckets.filter("sets > 1"))
    pivots = matched.groupBy("doc_id").agg(F.max("centre").alias("home_rank"))
    return pivots.withColumn("home", F.col("home_rank.doc_id"))


def _assign_probes(entries: DataFrame, hot_blocks: HotKeys) -> DataFrame:
    """Pair each set with the pivots of other sets in its buckets that outrank its own pivot."""
    bucket_pivots = entries.selectExpr("key", "home_rank AS other_rank").distinct()
    matched = hot_blocks.join(entries, bucket_pivots).filter("other_rank > home_rank")
    return matched.selectExpr("doc_id", "other_rank.doc_id AS home").distinct()


def _with_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = [
                hashes.view(np.int64)
                for hashes in build_shingle_sets(batch["text"], similarity.words)
            ]
            column = pa.array(sets, pa.list_(pa.int64()))
            yield batch.select(["doc_id", "home"]).append_column("shingles", column)

    return texts.mapInArrow(
        add_shingles, "doc_id bigint, home bigint, shingles array<bigint>"
    )


def _assign_tiles(
    members: DataFrame, probes: DataFrame, hot_pivots: HotKeys
) -> DataFrame:
    """Hash-partition each group into a grid of numbered tiles: probes by row, members by column."""
    sides = probes.withColumn("is_guest", F.lit(True)).unionByName(
        members.withColumn("is_guest", F.lit(False))
    )
    is_probe = F.col("is_guest")
    load = F.greatest(F.size("shingles"), F.lit(_MIN_LOAD))
    grids = sides.groupBy("home").agg(
        F.ceil(F.sum(F.when(is_probe, load)) / TILE_SHINGLES).alias("height"),
        F.ceil(F.sum(F.when(~is_probe, load)) / TILE_SHINGLES).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("doc_id"), height)
    column = F.pmod(F.xxhash64("doc_id"), width)
    tile_ids = F.when(
        is_probe, F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.sequence(column, height * width - 1, width))
    tiled = hot_pivots.join(sides, grids.filter(height > 0)).withColumn(
        "tile", F.explode(tile_ids)
    )
    return tiled.select("tile", *sides.columns)


def _find_links_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_tile_links(tile: pa.Table) -> pa.Table:
        components = tile["joined_to"].to_numpy()
        is_probe = tile["is_guest"].to_numpy()
        pairs = np.array(
            list(
                find_spanning_links(
                    _extract_shingle_sets(tile), components, is_probe, similarity
                )
            ),
            int,
        )
        sources, targets = tile["doc_id"].to_numpy()[pairs.reshape(-1, 2).T]
        return pa.table({"source": sources, "target": targets})

    return tiles.groupBy("home", "tile").applyInArrow(
        find_tile_links, "source bigint, target bigint"
    )


def _count_links_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the links of each set within each tile.

    Two members of a group are compared twice, once with each as the probe. A probe from another
    group is compared only once, so it updates the counts on both sides.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        nodes, copy_counts, is_member, is_probe = (
            tile[name].to_numpy()
            for name in ("doc_id", "copies", "at_home", "is_guest")
        )
        counts = np.zeros(len(nodes), np.int64)
        for probe, matches in find_all_links(
            _extract_shingle_sets(tile), is_probe, similarity
        ):
            counts[probe] = copy_counts[matches[nodes[matches] != nodes[probe]]].sum()
            if not is_member[probe]:
                counts[matches] += copy_counts[probe]
        return pa.table({"node": nodes, "n_links": counts})

    return tiles.groupBy("home", "tile").applyInArrow(
        count_tile_links, "node bigint, n_links bigint"
    )


def _extract_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]]
