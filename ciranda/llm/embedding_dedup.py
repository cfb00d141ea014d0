"""Near-duplicate embedding detection using a robust-pruned flat graph (Subramanya et al., "DiskANN").

1. Deduplicate identical vectors, fit centroids on a sample, and assign each vector to its two nearest clusters.
2. Split large clusters into shards, build a robust-pruned graph per shard, and merge each vector's adjacency lists.
3. Search the shards of each vector's nearest clusters, and verify every candidate in double precision.
4. Measure recall on a sample by brute force. While it is too low, retry with more probes and a wider beam.

Tasks return link counts and a spanning forest rather than pairs, so task output grows only linearly with the size
of a dense group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from ciranda.llm.arrays import (
    update_component_labels,
    lengths_to_offsets,
    concat_ranges,
)
from ciranda.llm.corpus import bounded_sample
from ciranda.llm.groups import with_component_minimum
from ciranda.llm.vector_graph import (
    InvertedMultiIndex,
    ShardGraph,
    cosine_similarities,
    robust_prune,
)
from ciranda.operators.relational import lookup
from ciranda.sources.workspace import materialize

MIN_COSINE = 0.95

_CLUSTERS_PER_NODE = 2
_QUERIES_PER_STEP = 256
# Tolerance for rounding error, because the search runs in single precision.
_COSINE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Index and search settings. There are up to ``max_centroids`` squared clusters, 67 million by default.

    Only two samples are collected to the driver: up to ``max_centroids * sample_per_centroid`` vectors to fit the
    centroids, and ``audit_rows`` vectors to measure recall.
    """

    shard_rows: int = 4096
    max_centroids: int = 8192
    sample_per_centroid: int = 64
    degree: int = 16
    alpha: float = 1.2
    probes: int = 3
    beam: int = 8
    audit_rows: int = 2000
    min_recall: float = 0.97


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and the measured ``recall`` for each input row.

    ``n_links`` counts the other rows found with cosine similarity of at least ``min_cosine``; pairs below the
    threshold are never linked. ``component_id`` is the lowest id in the connected component. An ``embedding`` that
    is null, empty or zero, or contains a null or non-finite value, is never linked, and neither are embeddings of
    different lengths. Duplicate rows link to each other. Rows with null ids are linked normally, but are ignored
    when choosing the component id. Other columns are ignored.
    """
    df = embeddings.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    # Two independent 64-bit hashes identify a vector.
    digest = struct(
        xxhash64("vector").alias("draw"),
        xxhash64(size("vector"), "vector").alias("check"),
    )
    df = df.withColumn("digest", when(_is_valid_vector(), digest))
    agg_exprs = (
        expr(sql)
        for sql in (
            "first(vector) AS vector",
            "count(*) AS copies",
            "min(vec_id) AS first",
        )
    )
    deduplicated = df.where("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    matches, recall = _search_with_recall_check(
        nodes, min_cosine, settings or GraphSettings()
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    groups = with_component_minimum(
        nodes.drop("vector"),
        matches.where("node <> root").select("node", "root"),
        "first",
    )
    return lookup(
        df.drop("vector"), groups.join(link_counts, "node", "left"), "digest", "left"
    ).select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        coalesce("first", "vec_id").alias("component_id"),
        lit(recall).alias("recall"),
    )


def _is_valid_vector() -> Column:
    return expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )


def _normalize_vectors(
    rows: pa.Table | pa.RecordBatch, max_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vector`` column L2-normalized and zero-padded to ``max_dim``, and the original dimensions."""
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(rows), max_dim))
    vectors.ravel()[concat_ranges(np.arange(len(rows)) * max_dim, dims)] = (
        pc.list_flatten(rows["vector"]).to_numpy()
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), dims


def _search_with_recall_check(
    nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Widen the search until it reaches ``min_recall`` or is exhaustive, and return the matches and recall.

    ``draw`` is a hash of the vector alone, so nodes are ordered and partitioned deterministically.
    """
    nodes = nodes.select("node", "copies", "vector", "digest.draw")
    n_nodes, max_dim = nodes.selectExpr("count(*)", "max(size(vector))").first()
    if not n_nodes:
        return nodes.selectExpr("node", "node AS root", "0L AS links"), 1.0
    # Target an average cluster size of half a shard, so that few clusters need splitting.
    n_centroids = min(
        math.isqrt(2 * _CLUSTERS_PER_NODE * n_nodes // settings.shard_rows) + 1,
        settings.max_centroids,
    )
    sample = (
        bounded_sample(nodes, n_centroids * settings.sample_per_centroid, "draw")
        .toArrow()
        .sort_by("draw")
    )
    index = InvertedMultiIndex(
        _normalize_vectors(sample, max_dim)[0].astype(np.float32),
        min(n_centroids, len(sample)),
    )

    clustered = _with_nearest_clusters(nodes, index, max_dim, settings.probes)
    adjacency = materialize(_build_merged_adjacency(clustered, max_dim, settings))
    ground_truth = materialize(
        _count_exact_neighbours(nodes, max_dim, min_cosine, settings.audit_rows)
    )
    while True:
        matches = materialize(
            _search_shards(clustered, adjacency, max_dim, min_cosine, settings)
        )
        comparison = ground_truth.join(
            matches.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        (recall,) = comparison.selectExpr(
            "coalesce(avg(least(coalesce(partners, 0) / expected, 1)), 1)"
        ).first()
        is_exhaustive = (
            settings.probes >= index.count and settings.beam >= settings.shard_rows
        )
        if recall >= settings.min_recall or is_exhaustive:
            return matches, round(recall, 6)
        settings = replace(settings, probes=2 * settings.probes, beam=2 * settings.beam)
        clustered = _with_nearest_clusters(nodes, index, max_dim, settings.probes)


def _with_nearest_clusters(
    nodes: DataFrame, index: InvertedMultiIndex, max_dim: int, probes: int
) -> DataFrame:
    """Add a ``clusters`` column with each node's nearest clusters, ordered by distance."""
    n_nearest = min(max(probes, _CLUSTERS_PER_NODE), index.count)

    @arrow_udf("array<long>")
    def nearest_clusters(vector: pa.Array) -> pa.Array:
        vectors, _ = _normalize_vectors(pa.table({"vector": vector}), max_dim)
        cluster_ids = index.nearest(vectors.astype(np.float32), n_nearest)
        return pa.ListArray.from_arrays(
            np.arange(len(cluster_ids) + 1) * n_nearest, cluster_ids.ravel()
        )

    return materialize(nodes.withColumn("clusters", nearest_clusters("vector")))


def _assign_cluster_shards(
    clustered: DataFrame, df: DataFrame, shard_rows: int
) -> DataFrame:
    """Explode ``df`` to one row per node and cluster, with the cluster's zero-based ``rank`` for that node.

    A large cluster's members are split into ``parts`` shards, and the nodes that probe it into ``blocks`` blocks.
    """
    explode_expr = "posexplode(clusters) AS (rank, cluster)"
    split_counts = clustered.selectExpr(explode_expr).groupBy("cluster")
    split_counts = split_counts.agg(
        expr(
            f"greatest(ceil(count_if(rank < {_CLUSTERS_PER_NODE}) / {shard_rows}), 1) AS parts"
        ),
        expr(f"ceil(count(*) / {2 * shard_rows}) AS blocks"),
    )
    large_clusters = materialize(split_counts.where("parts > 1 OR blocks > 1"))
    return lookup(
        df.selectExpr("*", explode_expr), large_clusters, "cluster", "left"
    ).fillna(1, ["parts", "blocks"])


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` using a fixed number of partitions.

    Spark coalesces partitions by byte size, which would put these compute-heavy groups into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _build_merged_adjacency(
    clustered: DataFrame, max_dim: int, settings: GraphSettings
) -> DataFrame:
    """Build a graph per shard and merge each node's ``neighbours`` across its shards."""

    def build_shard_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = _normalize_vectors(shard, max_dim)[0].astype(np.float32)
        sources, targets = robust_prune(vectors, settings.degree, settings.alpha)
        offsets = lengths_to_offsets(np.bincount(sources, minlength=len(shard)))
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["node"].to_numpy()[targets]
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    members = _assign_cluster_shards(clustered, clustered, settings.shard_rows).where(
        f"rank < {_CLUSTERS_PER_NODE}"
    )
    members = members.selectExpr(
        "node", "vector", "draw", "cluster", "pmod(draw, parts) AS part"
    )
    shards = _repartition_and_group(members, "cluster", "part")
    adjacency = shards.applyInArrow(
        build_shard_adjacency, "node long, neighbours array<long>"
    )
    return adjacency.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )


def _search_shards(
    clustered: DataFrame,
    adjacency: DataFrame,
    max_dim: int,
    min_cosine: float,
    settings: GraphSettings,
) -> DataFrame:
    """Run the search per tile: one shard's members paired with a bounded block of the queries probing its cluster."""
    as_member = "transform(sequence(0L, blocks - 1), block -> (pmod(draw, parts) AS part, block, true AS member))"
    as_query = "transform(sequence(0L, parts - 1), part -> (part, pmod(draw, blocks) AS block, false AS member))"
    roles = f"inline(if(rank < {_CLUSTERS_PER_NODE}, concat({as_member}, {as_query}), {as_query}))"
    assigned = _assign_cluster_shards(
        clustered, clustered.join(adjacency, "node"), settings.shard_rows
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        """Return each linked row's component root, distinct match count, and match count including duplicates."""
        tile = tile.sort_by([("member", "descending"), ("draw", "ascending")])
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        labels, (degrees, n_links) = np.arange(len(tile)), np.zeros(
            (2, len(tile)), np.int64
        )
        for query_idx, hit_idx in _verified_links(
            tile, max_dim, min_cosine, settings.beam
        ):
            for src, dst in ((query_idx, hit_idx), (hit_idx, query_idx)):
                np.add.at(degrees, src, 1)
                np.add.at(n_links, src, copies[dst])
            labels = update_component_labels(labels, query_idx, hit_idx)
        return pa.table(
            {"node": ids, "root": ids[labels], "partners": degrees, "links": n_links}
        ).filter(degrees > 0)

    tiles = _repartition_and_group(
        assigned.selectExpr("* EXCEPT (rank, parts, blocks)", roles),
        "cluster",
        "part",
        "block",
    )
    return tiles.applyInArrow(
        search_tile, "node long, root long, partners long, links long"
    )


def _verified_links(
    tile: pa.Table, max_dim: int, min_cosine: float, beam: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of verified (query, member) row indices. The tile must be sorted with members first.

    A pair can appear in several tiles and in both directions. To avoid double counting, it is emitted only for the
    query with the lower ``draw``, and only in the first of the member's clusters that the query probes.
    """
    n_members = pc.sum(tile["member"]).as_py()
    if not n_members:
        return
    node_ids = tile["node"].to_numpy()
    cluster = tile["cluster"][0].as_py()
    precedence = np.argsort(np.lexsort((node_ids, tile["draw"].to_numpy())))
    clusters = pc.list_flatten(tile["clusters"]).to_numpy().reshape(len(tile), -1)
    vectors_f64, dims = _normalize_vectors(tile, max_dim)
    vectors_f32 = vectors_f64.astype(np.float32)
    sources = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["neighbours"]).to_numpy()
    )
    targets = pd.Index(node_ids[:n_members]).get_indexer(
        pc.list_flatten(tile["neighbours"]).to_numpy()
    )
    sources = sources[targets >= 0]
    targets = targets[targets >= 0]
    graph = ShardGraph(
        vectors_f32[:n_members],
        sources[sources < n_members],
        targets[sources < n_members],
    )

    for start in range(n_members, len(tile), _QUERIES_PER_STEP):
        end = start + _QUERIES_PER_STEP
        batch_edges = slice(*np.searchsorted(sources, [start, end]))
        seeds = sources[batch_edges] - start, targets[batch_edges]
        query_idx, hit_idx = graph.range_search(
            vectors_f32[start:end], seeds, min_cosine - _COSINE_TOLERANCE, beam
        )
        query_idx += start
        primary_cluster = clusters[hit_idx, 0]
        is_eligible = (primary_cluster == cluster) | (
            clusters[query_idx] != primary_cluster[:, None]
        ).all(axis=1)
        is_eligible &= (precedence[query_idx] < precedence[hit_idx]) & (
            dims[query_idx] == dims[hit_idx]
        )
        query_idx = query_idx[is_eligible]
        hit_idx = hit_idx[is_eligible]
        is_match = (
            cosine_similarities(vectors_f64, query_idx, vectors_f64, hit_idx)
            >= min_cosine
        )
        yield query_idx[is_match], hit_idx[is_match]


def _count_exact_neighbours(
    nodes: DataFrame, max_dim: int, min_cosine: float, audit_rows: int
) -> DataFrame:
    """Compute each sampled node's ``expected`` neighbour count by blockwise brute force, omitting zero counts."""
    sample = bounded_sample(nodes, audit_rows, "draw", "copies").toArrow()
    (queries, query_dims), query_nodes = (
        _normalize_vectors(sample, max_dim),
        sample["node"].to_numpy(),
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(queries), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                block = batch.slice(start, _QUERIES_PER_STEP)
                vectors, dims = _normalize_vectors(block, max_dim)
                is_comparable = (query_nodes[:, None] != block["node"].to_numpy()) & (
                    query_dims[:, None] == dims
                )
                expected += ((queries @ vectors.T >= min_cosine) & is_comparable).sum(
                    axis=1
                )
        yield pa.record_batch({"node": query_nodes, "expected": expected}).filter(
            expected > 0
        )

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_neighbours, "node long, expected long"
    )
    return partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))
