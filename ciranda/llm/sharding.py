"""Sharding by balanced label propagation, using only DataFrame functions.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs". Linked documents start
evenly distributed. Each pass proposes moving them to the shard that holds most of their neighbours, and capacity
constraints decide which moves are accepted. Unlinked documents cannot add to the edge cut, so they are assigned last
to balance the shard sizes.

Only totals per shard, or per pair of shards, are collected to the driver; this scales to several hundred shards.
"""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from ciranda.llm.corpus import unpack_row, pack_row
from ciranda.llm.running_totals import with_group_prefix_sum
from ciranda.operators.relational import lookup, scalar
from ciranda.sources.workspace import materialize

MAX_PASSES = 10
BALANCE_TOLERANCE = 0.01

# Moves between two shards are accepted in batches (``lot``), grouped by gain (capped at this value), then by hash.
_MAX_GAIN = 4
_BUCKETS_PER_GAIN = 16


def build_star_edges(docs: DataFrame, group_key: Column) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with the same non-null ``group_key``, avoiding all-pairs edges."""
    members = docs.select("doc_id", group_key.alias("shared")).dropna()
    hubs = members.groupBy("shared").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("copies")
    )
    return (
        lookup(members, hubs.filter("copies > 1"), "shared")
        .filter("doc_id <> hub")
        .select("doc_id", "hub")
    )


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column,
    max_passes: int = MAX_PASSES,
    tolerance: float = BALANCE_TOLERANCE,
) -> DataFrame:
    """Add or replace ``shard``, balanced by total ``size``, and ``slot``, a contiguous 0-based index in each shard.

    ``links`` has two id columns; null, unknown, duplicate and self links are ignored. Moves never take a shard more
    than ``tolerance`` above the mean load, so any larger group is split. Ties go to the lower shard. Rows with the
    same id, or a null id, go to one shard with separate slots. A null size counts as 0. The result is deterministic.
    """
    packed = docs.select(
        pack_row(docs),
        _node_id("doc_id").alias("node"),
        size.cast("long").alias("size"),
    )
    edges = _build_directed_edges(links)
    nodes = _assign_size_tiers(packed, edges)

    linked = _balance_tier(nodes.filter("tier = 'linked'"), [0] * num_shards)
    total_size, unlinked_size = nodes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(if(degree = 0, size, 0)), 0)"
    ).first()
    load_bounds = total_size / num_shards * (
        1 - tolerance
    ) - unlinked_size, total_size / num_shards * (1 + tolerance)
    linked, loads = _propagate_labels(
        linked,
        edges,
        _compute_shard_loads(linked, [0] * num_shards),
        load_bounds,
        max_passes,
    )

    large = _balance_tier(nodes.filter("tier = 'large'"), loads)
    small = _balance_tier(
        nodes.filter("tier = 'small'"), _compute_shard_loads(large, loads)
    )
    assigned = lookup(
        packed, linked.union(large).union(small).select("node", "shard"), "node"
    )
    numbered = with_group_prefix_sum(
        assigned.selectExpr("row", "shard", "node AS draw", "1L AS one"), "shard", "one"
    )
    return unpack_row(numbered, shard=col("shard"), slot=col("before"))


def _node_id(id_col: str) -> Column:
    """Hash an id to a node id that doubles as a pseudo-random sort key. A collision only co-locates two documents."""
    return xxhash64(col(id_col).cast("long"))


def _build_directed_edges(links: DataFrame) -> DataFrame:
    pairs = (
        links.toDF("one", "other")
        .filter("one <> other")
        .select(_node_id("one").alias("a"), _node_id("other").alias("b"))
    )
    return materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()
    )


def _assign_size_tiers(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return nodes with their tier and its prefix sum of sizes. Small nodes are assigned last to correct imbalance."""
    sizes = docs.selectExpr("node", "coalesce(size, 0) AS size", "0 AS degree")
    by_node = sizes.union(edges.selectExpr("node", "NULL", "1")).groupBy("node")
    nodes = by_node.agg(
        F.sum("size").alias("size"), F.sum("degree").alias("degree")
    ).filter("size IS NOT NULL")
    is_large = col("size") > scalar(sizes, "avg(size)")
    tier = when(col("degree") > 0, "linked").when(is_large, "large").otherwise("small")
    return materialize(
        with_group_prefix_sum(
            nodes.withColumns({"tier": tier, "draw": col("node")}), "tier", "size"
        )
    )


def _balance_tier(tier_nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Split a tier into contiguous ranges that fill the least-loaded shards to a common target load."""
    (tier_size,) = tier_nodes.selectExpr("coalesce(sum(size), 0)").first()
    target_load = min(
        (tier_size + total_load) / count
        for count, total_load in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds_sql = ", ".join(
        f"{bound}D"
        for bound in accumulate(
            (max(target_load - load, 0.0) for load in loads[:-1]), initial=0.0
        )
    )
    shard_sql = f"size(filter(array({bounds_sql}), cut -> cut <= before + size / 2)) - 1 AS shard"
    return tier_nodes.selectExpr("node", "size", "degree", shard_sql)


def _compute_shard_loads(assignments: DataFrame, base_loads: list[int]) -> list[int]:
    added_loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [load + added_loads.get(shard, 0) for shard, load in enumerate(base_loads)]


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    load_bounds: tuple[float, float],
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Move nodes to their neighbours' shards and return the updated assignments and loads.

    Stops early when no move is accepted. Two neighbours moving at once would only swap shards, so passes alternate
    between moves that follow a higher-degree neighbour and all other moves.
    """
    for iteration in range(max_passes):
        proposals = materialize(
            _propose_moves(assignments, edges, len(loads), iteration)
        )
        batches = (
            proposals.groupBy("lot", "follows", "shard", "wanted")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        for follows in (iteration % 2 == 0, iteration % 2 == 1):
            accepted_ids, new_loads = _select_feasible_moves(
                [batch for batch in batches if batch.follows == follows],
                loads,
                *load_bounds,
            )
            if accepted_ids:
                break
        else:
            break
        moves = proposals.filter(
            f"follows = {follows} AND lot IN ({', '.join(f'{batch_id}L' for batch_id in accepted_ids)})"
        )
        with_moves = assignments.join(moves.select("node", "wanted"), "node", "left")
        assignments = materialize(
            with_moves.selectExpr(
                "node", "size", "degree", "coalesce(wanted, shard) AS shard"
            )
        )
        loads = new_loads
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_shards: int, iteration: int
) -> DataFrame:
    """Propose a target shard (``wanted``) and batch id for nodes with more neighbours there than in their own shard."""
    neighbours = assignments.selectExpr(
        "node AS neighbour", "shard AS wanted", "degree"
    )
    votes = lookup(edges, neighbours, "neighbour").groupBy("node", "wanted")
    votes = votes.agg(
        F.count("*").alias("votes"),
        expr("max(struct(degree, neighbour AS node)) AS leader"),
    )
    votes_by_node = votes.groupBy("node").agg(
        expr("max(struct(votes, -wanted AS tie, wanted, leader)) AS best"),
        expr("map_from_entries(collect_list(struct(wanted, votes))) AS by_shard"),
    )
    gain = expr("best.votes - coalesce(try_element_at(by_shard, shard), 0)")
    bucket_sql = f"least(gain, {_MAX_GAIN}) * {_BUCKETS_PER_GAIN} + pmod(hash(node, {iteration}), {_BUCKETS_PER_GAIN})"
    return (
        assignments.join(votes_by_node, "node")
        .withColumn("gain", gain)
        .filter("gain > 0")
        .selectExpr(
            "node",
            "size",
            "shard",
            "best.wanted",
            "best.leader > struct(degree, node) AS follows",
            f"(({bucket_sql}) * {num_shards} + shard) * {num_shards} + best.wanted AS lot",
        )
    )


def _select_feasible_moves(
    batches: list[Row], loads: list[int], min_load: float, max_load: float
) -> tuple[set[int], list[int]]:
    """Accept all move batches, then roll back the lowest-gain ones that push a shard's load out of bounds.

    Full shards can still exchange nodes, since outgoing moves free capacity for incoming ones. Returns the accepted
    batch ids and the new loads.
    """
    accepted_ids = {batch.lot for batch in batches}
    new_loads = list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for batch in sorted(batches, reverse=True):
        new_loads[batch.wanted] += batch.size
        new_loads[batch.shard] -= batch.size
        incoming[batch.wanted].append(batch)
        outgoing[batch.shard].append(batch)

    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while (
            not min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            batch = (incoming if new_loads[shard] > loads[shard] else outgoing)[
                shard
            ].pop()
            if batch.lot in accepted_ids:
                accepted_ids.remove(batch.lot)
                new_loads[batch.wanted] -= batch.size
                new_loads[batch.shard] += batch.size
                pending_shards += [batch.wanted, batch.shard]
    return accepted_ids, new_loads
