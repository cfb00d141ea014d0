"""Connected components of an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from ciranda.operators.relational import lookup
from ciranda.sources.workspace import materialize

# Maximum number of nodes a task keeps in memory during local edge contraction.
MAX_LOCAL_NODES = 500_000


def connected_components(
    edges_df: DataFrame, max_local_nodes: int = MAX_LOCAL_NODES
) -> DataFrame:
    """Map nodes to the minimum node ID in their component, given undirected edges as two non-null bigint columns.

    Returns ``node`` and ``root`` for every connected node that is not itself a root.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Chains shrink geometrically, the
    edge list never grows, and high-degree nodes only go through a min aggregation and a splittable join.
    """
    pairs_df = materialize(_contract_local_edges(edges_df, max_local_nodes))
    while True:
        pairs_df = materialize(_small_star(_large_star(pairs_df)))
        if pairs_df.filter("moved").isEmpty():
            return pairs_df.select("node", "root")


def _contract_local_edges(edges_df: DataFrame, max_local_nodes: int) -> DataFrame:
    """Contract each partition's edges into equivalent stars using union-find, which saves most global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        def flush_stars() -> pa.RecordBatch:
            nodes = list(parent)
            roots = [find_root(node) for node in nodes]
            parent.clear()
            return pa.record_batch(
                [pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())],
                ["node", "root"],
            )

        for batch in batches:
            for endpoints in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                min_root, max_root = sorted(map(find_root, endpoints))
                if min_root != max_root:
                    parent[max_root] = min_root
            if len(parent) >= max_local_nodes:
                yield flush_stars()
        yield flush_stars()

    return edges_df.mapInArrow(contract_partition, "node bigint, root bigint")


def _large_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = pairs_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup(pairs_df, min_neighbour_df, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbour_df = pairs_df.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_df = lookup(pairs_df, min_neighbour_df, "node").selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root <> lowest AS moved",
    )
    return relinked_df.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
