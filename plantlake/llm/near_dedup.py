"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Exact duplicates collapse to their lowest id, and each distinct text gets a BagMinHash signature.
2. Texts that match in a band of the signature share an LSH bucket. All buckets with the same lowest
   id form one *candidate group* (the ``circle`` column), so a text is shuffled once per group
   rather than once per band.
3. A group is verified in *tiles* of bounded size. A tile computes the exact overlap of its shingle
   multisets and returns a spanning forest of the similarity graph rather than all similar pairs.
4. A group too large for one tile is hash-partitioned, each text to two tiles, which merges its
   large clusters. Any edges still missing must connect different clusters. Texts that share too few
   shingles with other clusters are pruned, and the rest are compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plantlake.functions.text import or_empty
from plantlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    members,
    dense_rank,
    find_run_bounds,
)
from plantlake.llm.bagminhash import compute_band_keys, compute_signatures
from plantlake.llm.words import (
    Words,
    hash_shingles,
    iter_text_blocks,
    select_texts,
    hash_windows,
)
from plantlake.operators.components import connected_components, compute_star_edges
from plantlake.operators.joins import lookup_join
from plantlake.staging import stage, stage_result

# Added to each text's byte size when sizing tiles, which bounds the number of texts per tile.
_ROW_OVERHEAD_BYTES = 2000
_MAX_MATRIX_CELLS = 1 << 22
# Keeps a similarity of exactly the threshold from being lost to rounding.
_EPSILON = 1e-6


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is three in a million for pairs at similarity
    0.8, and less than one in a trillion at 0.9. ``tile_bytes`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_bytes: int = 1_500_000


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id`` (its cluster's lowest id) and ``is_duplicate``.

    Reads ``doc_id`` and ``text``. Two documents are linked if they have the same words, or if the
    similarity of their shingle multisets reaches the threshold; case is ignored. Clusters are the
    connected components. Texts shorter than a shingle are only linked to exact duplicates, so all
    empty and null texts form one cluster. Rows that share an id are treated as one document, with
    the links of all its texts. Rows with a null id are dropped.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    return stage_result(docs.sparkSession, lambda: _cluster_texts(texts, settings))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, with all its columns.

    Among rows that share an id, keeps one whose text sorts first. Rows with a null id are dropped.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, settings)
        .filter(~col("is_duplicate"))
        .select("doc_id")
    )
    rows = select_texts(docs, struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    min_text_row = min_by("row", or_empty("row.text"))
    return rows.groupBy("doc_id").agg(min_text_row.alias("row")).select("row.*")


def _cluster_texts(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    sketches = stage(_compute_sketches(texts, settings)).rows
    unique_sketches = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), first("buckets").alias("buckets")
    )
    unique_sketches = stage(unique_sketches).rows
    candidates = stage(
        texts.join(_find_candidate_groups(unique_sketches), "doc_id").distinct()
    ).rows

    group_members = _explode_candidate_groups(
        candidates.withColumn("class_id", col("doc_id"))
    )
    tile_counts, metrics = stage(
        group_members.groupBy("circle").agg(
            _count_tiles(_estimate_total_bytes(), settings).alias("tiles")
        ),
        crowded=count_if(col("tiles") > 1),
    )
    tile_ids = [pmod(xxhash64("doc_id", lit(salt)), "tiles") for salt in range(2)]
    tile_members = lookup_join(
        group_members, tile_counts, "circle", "inner"
    ).withColumn("tile", explode(array_distinct(array(*tile_ids))))
    component_maps = [
        connected_components(_find_similarity_edges(tile_members, settings))
    ]
    if metrics["crowded"]:
        large_groups = tile_counts.filter(col("tiles") > 1).select("circle")
        large_group_texts = (
            lookup_join(group_members, large_groups, "circle", "inner")
            .groupBy("doc_id", "class_id", "text")
            .agg(collect_set("circle").alias("circles"))
        )
        eligible = _filter_cross_cluster_candidates(
            stage(_merge_clusters(large_group_texts, component_maps[0])).rows, settings
        )
        component_maps.append(
            connected_components(
                _find_similarity_edges(
                    _build_cross_cluster_tiles(eligible, settings), settings
                )
            )
        )

    clusters = lookup_join(
        sketches.select("doc_id", "fingerprint"),
        unique_sketches.drop("buckets"),
        "fingerprint",
    )
    for component_map in component_maps:
        clusters = _merge_clusters(clusters, component_map)
    return _one_row_per_id(clusters.select("doc_id", "class_id"))


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 18):
            words = Words(pc.utf8_lower(block["text"]))
            hashes = words.hashes()
            fingerprints = [
                hashlib.blake2b(hashes[start:stop], digest_size=16).digest()
                for start, stop in pairwise(words.bounds)
            ]
            shingles, bounds = hash_windows(
                hashes, words.bounds, settings.shingle_words
            )
            num_hashes = settings.bands * settings.band_rows
            band_keys = compute_band_keys(
                compute_signatures(
                    *_count_shingles(shingles, bounds), len(block), num_hashes
                ),
                settings.bands,
            )
            has_shingles = np.diff(bounds) > 0
            buckets = pa.ListArray.from_arrays(
                sizes_to_bounds(has_shingles * settings.bands),
                band_keys[has_shingles].ravel(),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "fingerprint": fingerprints,
                    "buckets": buckets,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, fingerprint binary, buckets array<long>"
    )


def _count_shingles(
    shingles: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, 48-bit hash and count of each distinct shingle per text in a block."""
    text_idx = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    packed_keys, counts = np.unique(text_idx << 48 | shingles >> 16, return_counts=True)
    return (packed_keys >> 48).view(np.int64), packed_keys & (2**48 - 1), counts


def _find_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    """For each document that shares a bucket, collect the lowest id of each bucket it shares."""
    doc_buckets = unique_sketches.select(
        col("class_id").alias("doc_id"), explode("buckets").alias("bucket")
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("circle"), count(lit(1)).alias("size"))
        .filter(col("size") > 1)
    )
    group_members = lookup_join(doc_buckets, shared_buckets, "bucket", "inner")
    return group_members.groupBy("doc_id").agg(collect_set("circle").alias("circles"))


def _explode_candidate_groups(texts: DataFrame) -> DataFrame:
    return texts.withColumn("circle", explode("circles")).drop("circles")


def _estimate_total_bytes() -> Column:
    return F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)


def _count_tiles(total_bytes: Column, settings: NearDedupSettings) -> Column:
    return ceil(total_bytes / settings.tile_bytes)


def _merge_clusters(df: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, component_map.withColumnRenamed("node", "class_id"), "class_id"
    )
    return joined.withColumn("class_id", coalesce("component", "class_id")).drop(
        "component"
    )


def _find_similarity_edges(
    tile_members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges between clusters that connect all similar texts within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, bounds = hash_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        sizes = np.diff(bounds)
        overlaps = compute_bag_overlaps(shingles, sizes)
        is_similar = overlaps + _EPSILON >= settings.threshold * (
            sizes[:, None] + sizes - overlaps
        )
        cluster_ids = tile["class_id"].to_numpy()
        src, dst = np.nonzero(
            is_similar & (overlaps > 0) & (cluster_ids[:, None] > cluster_ids)
        )
        return pa.table(
            list(compute_star_edges(cluster_ids[src], cluster_ids[dst])),
            ["one", "other"],
        )

    tiles = tile_members.select(
        "circle", xxhash64("tile").alias("tile"), "class_id", "text"
    )
    return tiles.groupBy("circle", "tile").applyInArrow(
        verify_tile, "one long, other long"
    )


def compute_bag_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the multiset intersection size for every pair of different bags.

    ``elements`` holds the concatenated bags. Numbering the occurrences of each element turns bags
    into sets, whose overlaps can be computed as a matrix product.
    """
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    bag_idx = members(sizes)[0][order]
    occurrence = members(np.diff(find_run_bounds(elements, bag_idx)))[1]
    col_idx = dense_rank(elements + occurrence.view(np.uint64) * GOLDEN_RATIO_64)[1]
    is_shared = np.bincount(col_idx) > 1
    bag_idx = bag_idx[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]

    overlaps = np.zeros((len(sizes), len(sizes)))
    num_cols = is_shared.sum()
    step = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_cols, step):
        in_range = (col_idx >= start) & (col_idx < start + step)
        incidence = np.zeros((len(sizes), min(step, num_cols - start)), np.float32)
        incidence[bag_idx[in_range], col_idx[in_range] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _filter_cross_cluster_candidates(
    texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Keep group members that share enough shingles with other clusters to possibly match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, bounds = hash_shingles(block["text"], settings.shingle_words)
            text_idx, hashes, counts = _count_shingles(shingles, bounds)
            ids = {name: block[name].take(text_idx) for name in ("doc_id", "class_id")}
            size = np.diff(bounds)[text_idx]
            yield pa.record_batch(
                {**ids, "size": size, "shingle": hashes.view(np.int64), "count": counts}
            )

    shingle_counts = texts.drop("circles").mapInArrow(
        explode_shingles,
        "doc_id long, class_id long, size long, shingle long, count long",
    )
    cross_cluster_shingles = (
        shingle_counts.groupBy("shingle")
        .agg((F.min("class_id") < F.max("class_id")).alias("bridges"))
        .filter("bridges")
    )
    size = col("size")
    max_overlap = col("common") + _EPSILON
    threshold = settings.threshold
    overlap_bounds = (
        lookup_join(shingle_counts, cross_cluster_shingles, "shingle", "inner")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("common"), F.min("size").alias("size"))
        .filter(max_overlap >= threshold * size)
    )
    group_members = _explode_candidate_groups(
        stage(texts.join(overlap_bounds, "doc_id")).rows
    )
    min_sizes = group_members.groupBy("circle").agg(F.min("size").alias("smallest"))
    min_union = size + col("smallest") - max_overlap
    eligible = lookup_join(group_members, min_sizes, "circle").filter(
        max_overlap >= threshold * min_union
    )
    return stage(eligible.select("circle", "doc_id", "class_id", "text")).rows


def _build_cross_cluster_tiles(
    group_members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build tiles covering every pair of texts in a group, except within its largest cluster."""
    cluster_bytes = group_members.groupBy("circle", "class_id").agg(
        _estimate_total_bytes().alias("load")
    )
    layout = cluster_bytes.groupBy("circle").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("largest"),
        _count_tiles(F.max("load"), settings).alias("inner_blocks"),
        _count_tiles(F.sum("load") - F.max("load"), settings).alias("outer_blocks"),
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    doc_hash = xxhash64("doc_id")
    in_largest = col("class_id") == col("largest")
    block_id = when(in_largest, num_outer + pmod(doc_hash, num_inner)).otherwise(
        pmod(doc_hash, num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        lookup_join(group_members, layout.filter(num_outer > 0), "circle", "inner")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile", array(least(block_id, "partner"), greatest(block_id, "partner"))
        )
    )


def _one_row_per_id(clusters: DataFrame) -> DataFrame:
    """Merge clusters that share a ``doc_id``, and return one row per id."""
    by_id, metrics = stage(
        clusters.groupBy("doc_id").agg(
            F.min("class_id").alias("class_id"), F.max("class_id").alias("last")
        ),
        straddling=count_if(col("class_id") != col("last")),
    )
    if metrics["straddling"]:
        edges = clusters.toDF("doc_id", "one").join(by_id, "doc_id")
        by_id = _merge_clusters(
            by_id, connected_components(edges.selectExpr("one", "class_id AS other"))
        )
    return by_id.selectExpr("doc_id", "class_id", "doc_id != class_id AS is_duplicate")
