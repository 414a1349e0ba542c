"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are collapsed first. Texts that share an LSH *bucket* (one band of their MinHash
signature) are candidates, and get an edge if their exact weighted Jaccard similarity meets the
threshold. Each connected component is a duplicate cluster.

Candidate pairs are never materialized, and bucket sizes are not capped. Each text is first compared
with the anchor (most representative text) of each of its buckets, which connects a group of near
duplicates in linear time. Only texts that remain unconnected are compared with the rest of their
buckets, in bounded-size tiles that emit just enough edges to connect the matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.shingle_weights import BLOCK_BYTES, build_weighted_vectors
from shelfcast.llm.tables import (
    select_versioned_documents,
    unique_column_name,
    version_hash,
    with_group_aggregates,
    exclude_documents,
    materialize_and_clean_shuffle,
)
from shelfcast.llm.weighted_minhash import (
    WeightedJaccardScorer,
    band_buckets,
    read_vectors,
)
from shelfcast.session import materialize

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Case and whitespace are ignored.
        threshold: Minimum weighted Jaccard similarity for an edge between two texts.
        bands: Number of LSH bands. Each text is assigned to one bucket per band.
        samples_per_band: MinHash samples per band. With the defaults, the probability that a pair
            shares no bucket is 7e-6 at the threshold and below 1e-11 at similarity 0.9.
        block_bytes: Bytes of text a task vectorizes at a time. Does not affect the result.
        tile_shingles: Number of shingles on each side of a tile. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 30
    samples_per_band: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.samples_per_band) < 1:
            raise ValueError(
                "shingle_words, bands and samples_per_band must be at least 1"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and be at most 1")


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``class_id`` and ``is_duplicate`` for each input row.

    ``class_id`` is the lowest ``doc_id`` in the cluster; all its other documents are duplicates.
    Identical texts always share a cluster. Null text is treated as empty, and a text with no words
    only matches exact copies. Null ids sort last. Different texts with the same id are separate
    documents, ordered by hash; rows with the same id and text are one document with one result.
    """
    texts = select_versioned_documents(docs).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    doc_metadata = materialize(
        texts.withColumn("size", octet_length("text")).drop("text")
    )
    doc_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "version")
    distinct_texts = materialize(
        doc_metadata.groupBy("digest", "size").agg(F.min(doc_key).alias("leader"))
    )
    corpus_stats = distinct_texts.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    threshold = settings.threshold - _ROUNDING_TOLERANCE
    shingle_words = settings.shingle_words
    bucket_fn = partial(band_buckets, settings.bands, settings.samples_per_band)
    vectors = materialize_and_clean_shuffle(
        build_weighted_vectors(
            texts,
            *corpus_stats,
            shingle_words,
            threshold,
            bucket_fn,
            settings.block_bytes,
        )
    )
    members = materialize(
        connected_components(
            _find_similarity_edges(vectors, threshold, settings.tile_shingles)
        )
        .join(vectors.select("node", "digest"), "node")
        .join(distinct_texts.drop("size"), "digest")
    )
    members_with_leader = with_group_aggregates(
        members, "root", "node", F.min("leader").alias("candidate")
    )
    candidates = doc_metadata.withColumn("candidate", doc_key).unionByName(
        materialize(members_with_leader.select("digest", "candidate")),
        allowMissingColumns=True,
    )
    return (
        with_group_aggregates(
            candidates, "digest", "version", F.min("candidate").alias("leader")
        )
        .filter(isnotnull("version"))
        .select(
            "doc_id",
            "version",
            col("leader.doc_id").alias("class_id"),
            (col("leader") != doc_key).alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    clusters = materialize(cluster_near_duplicates(docs, settings))
    canonical_docs = exclude_documents(docs, clusters.filter("is_duplicate"))
    row_counts = (
        clusters.filter(~col("is_duplicate")).groupBy("doc_id", "version").count()
    )
    if not row_counts.filter(col("count") > 1).count():
        return canonical_docs
    version_col = unique_column_name(docs, "version")
    return (
        canonical_docs.withColumn(version_col, version_hash())
        .dropDuplicates(["doc_id", version_col])
        .drop(version_col)
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return edges that connect all similar texts sharing a bucket, directly or transitively."""
    node, label = col("node"), col("label")
    compare = partial(_compare_candidates, vectors, threshold, tile_shingles)
    entries = vectors.select("node", "size", explode("buckets").alias("bucket"))
    node_range_aggs = (F.min(node).alias("anchor"), F.max(node).alias("last"))
    shared_buckets = materialize(
        with_group_aggregates(
            entries,
            "bucket",
            "node",
            *node_range_aggs,
            having=col("anchor") < col("last"),
        )
    )
    anchor_groups = shared_buckets.select(
        col("anchor").alias("group"), node, "size", node.alias("label")
    )
    anchor_edges = materialize(
        compare(anchor_groups.withColumn("is_probe", node == col("group")))
    )

    # Texts with the same label are already connected. Buckets with identical members form one group.
    labels = anchor_edges.groupBy("node").agg(F.min("partner").alias("label"))
    non_anchors = shared_buckets.filter(node != col("anchor")).join(
        labels, "node", "left"
    )
    unresolved = with_group_aggregates(
        materialize(
            non_anchors.select(
                "bucket", node, "size", coalesce(label, node).alias("label")
            )
        ),
        "bucket",
        "node",
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
        bit_xor(xxhash64(node)).alias("group"),
        having=col("lowest") < col("highest"),
    )
    remaining_edges = compare(unresolved.withColumn("is_probe", label > col("lowest")))
    return anchor_edges.unionByName(remaining_edges)


def _compare_candidates(
    vectors: DataFrame, threshold: float, tile_shingles: int, entries: DataFrame
) -> DataFrame:
    """Return similarity edges between each group's probes and its other texts."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    entries = materialize(
        entries.select("group", "node", "size", "label", "is_probe").distinct()
    )
    vector_data = vectors.select("node", "shingles", "weights").hint("merge")
    tiled_vectors = _assign_tiles(entries, tile_shingles).join(vector_data, "node")
    return tiled_vectors.groupBy("group", "tile").applyInArrow(
        find_edges, "node long, partner long"
    )


def _assign_tiles(entries: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each group into a tile grid, replicating targets down a column and probes across a row."""
    is_probe, height, width, tile = map(col, ("is_probe", "height", "width", "tile"))
    capped_size = least("size", lit(tile_shingles))
    grids = with_group_aggregates(
        entries,
        "group",
        "node",
        ceil(F.sum(when(is_probe, capped_size)) / tile_shingles).alias("height"),
        ceil(F.sum(capped_size) / tile_shingles).alias("width"),
    )
    row_start = pmod(F.hash("node"), height) * width
    column = pmod(xxhash64("node"), width)
    column_tiles = sequence(column, height * width - 1, width)
    row_and_column_tiles = array_union(
        column_tiles, sequence(row_start, row_start + width - 1)
    )
    tiled = grids.withColumn(
        "tile", explode(when(is_probe, row_and_column_tiles).otherwise(column_tiles))
    )
    return tiled.select(
        "group",
        "tile",
        "node",
        "label",
        (is_probe & tile.between(row_start, row_start + width - 1)).alias("is_probe"),
        (tile % width == column).alias("is_target"),
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with the targets that it is not yet connected to."""
    (batch,) = tile.sort_by("node").combine_chunks().to_batches()
    nodes = batch["node"].to_numpy()
    labels = batch["label"].to_numpy().copy()
    is_pending = np.array(batch["is_target"])
    scorer = WeightedJaccardScorer(read_vectors(batch))
    edges = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(np.asarray(batch["is_probe"])):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        matches = candidates[scorer.similarities(probe, candidates) >= threshold]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[probe]
            edges.append(
                [
                    nodes[matches[first_indices]],
                    np.full(len(first_indices), nodes[probe]),
                ]
            )
    return pa.table(dict(zip(("node", "partner"), np.concatenate(edges, axis=1))))
