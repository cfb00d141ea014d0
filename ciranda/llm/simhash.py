"""SimHash near-duplicate detection with vantage-point trees.

Each tree node has a vantage point and a radius. Its inner child holds the fingerprints within that radius, and its
outer child those further than the radius minus ``max_distance``. By the triangle inequality, two matching
fingerprints cannot lie on opposite sides of that overlap, so some leaf holds both and no cross-leaf comparison is
needed. The top of the tree is built from a sample and its leaves are shards; each shard's task builds the remaining
subtree. Sampling affects only shard balance: the resulting pairs are exact.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from ciranda.llm.arrays import apply_in_batches
from ciranda.llm.corpus import (
    bounded_sample,
    document_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from ciranda.llm.groups import with_component_minimum
from ciranda.operators.relational import lookup
from ciranda.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_ROWS = 20_000
SAMPLE_ROWS = 1_000_000

_SEED = 42
_LEAF_ROWS = 512
_MIN_SAMPLED_PER_SHARD = 256
_SHINGLES_PER_STEP = 1 << 15


class _VPTreeNode(NamedTuple):
    """Internal node of the top-level tree. Each child is another node or a shard id."""

    vantage: np.uint64
    radius: int
    inner: tuple | int
    outer: tuple | int


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Repeated shingles count each time. A text with fewer
    than ``shingle_words`` words is a single shingle, and null or blank text has the fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        bit_counts = np.zeros(64, np.int64)
        while hashes := [
            xxhash.xxh64_digest(shingle, _SEED)
            for shingle in islice(shingles, _SHINGLES_PER_STEP)
        ]:
            bit_counts += (
                np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.frombuffer(
                    b"".join(map(compute_fingerprint, texts.to_pylist())), ">i8"
                ).astype(np.int64)
            )

    return apply_in_batches(text_or_empty().cast("binary"), fingerprint_batches, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all blank texts share a component.
    Fingerprints are deduplicated before the search. Rows with a null id are matched like any other, and a component
    of only such rows has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("node"))
    )
    components = _group_minimums(fingerprints, col("doc_id"), max_distance)
    return lookup(fingerprints, components, "node").selectExpr(
        "doc_id", "node AS fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the lowest id, nulls last."""
    precedence = struct(isnull("doc_id").alias("unnamed"), document_key().alias("key"))
    fingerprints = materialize(
        docs.select(
            precedence.alias("precedence"), simhash(shingle_words).alias("node")
        )
    )
    canonical_keys = (
        _group_minimums(fingerprints, col("precedence"), max_distance)
        .filter("first = own")
        .select("first.key.*")
    )
    keyed_docs = docs.select(document_key().alias("key"), pack_row(docs)).select(
        "key.*", "row"
    )
    return unpack_row(
        keyed_docs.join(canonical_keys, canonical_keys.columns).dropDuplicates(
            canonical_keys.columns
        )
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of the distinct fingerprints in ``node`` within ``max_distance`` bits.

    At distance 2 a fingerprint has at most 2,080 neighbours, regardless of its component's size. The top-level tree
    is built from at most ``sample_rows`` fingerprints and targets ``shard_rows`` rows per shard.
    """
    sample = _fingerprints_to_numpy(
        bounded_sample(fingerprints.select("node"), sample_rows, "node").toArrow()
    )
    sampled_per_shard = max(
        shard_rows * len(sample) // max(fingerprints.count(), 1), _MIN_SAMPLED_PER_SHARD
    )
    tree = _build_tree(sample, sampled_per_shard, max_distance, count())

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, members = zip(
                *_route_to_shards(tree, _fingerprints_to_numpy(batch), max_distance),
                strict=True,
            )
            sizes = [len(points) for points in members]
            yield pa.record_batch(
                {
                    "shard": np.repeat(shards, sizes),
                    "node": np.concatenate(members).view(np.int64),
                }
            )

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        pairs = np.unique(
            np.concatenate(list(_pairs(_fingerprints_to_numpy(shard), max_distance))),
            axis=0,
        ).view(np.int64)
        return pa.table({"low": pairs.min(axis=1), "high": pairs.max(axis=1)})

    routed = fingerprints.select("node").mapInArrow(
        route_batches, "shard long, node long"
    )
    return (
        routed.groupBy("shard")
        .applyInArrow(find_shard_pairs, "low long, high long")
        .distinct()
    )


def _group_minimums(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's minimum ``value`` over its rows (``own``) and its component (``first``)."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(value).alias("own")))
    edges = find_hamming_pairs(nodes, max_distance)
    return with_component_minimum(nodes.withColumn("first", col("own")), edges, "first")


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["node"].to_numpy().view(np.uint64)


def _find_best_split(
    points: np.ndarray, max_distance: int
) -> tuple[np.uint64, int] | None:
    """Return the candidate vantage point and radius that minimise the larger child, or None if it is too unbalanced.

    Candidates drawn from the data split dispersed points best. Random bit strings also split a tight cluster of
    near-duplicates.
    """
    rng = np.random.default_rng(int(np.bitwise_xor.reduce(points)))
    candidates = np.concatenate(
        [rng.choice(points, 6), rng.integers(0, 2**64, 2, np.uint64)]
    )
    sample = points[:: len(points) // 1024 + 1]
    distances = np.bitwise_count(candidates[:, None] ^ sample)
    cumulative_counts = np.cumsum(
        [np.bincount(row, minlength=65 + max_distance) for row in distances], axis=1
    )
    max_child_sizes = np.maximum(
        cumulative_counts[:, max_distance:], len(sample) - cumulative_counts[:, :65]
    )
    best, radius = np.unravel_index(max_child_sizes.argmin(), max_child_sizes.shape)
    return (
        (candidates[best], int(radius) + max_distance)
        if max_child_sizes.min() <= 0.75 * len(sample)
        else None
    )


def _split_points(
    points: np.ndarray, vantage: np.uint64, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return points[distances <= radius], points[distances > radius - max_distance]


def _build_tree(
    sample: np.ndarray, leaf_rows: int, max_distance: int, shard_ids: Iterator[int]
) -> _VPTreeNode | int:
    split = _find_best_split(sample, max_distance) if len(sample) > leaf_rows else None
    if split is None:
        return next(shard_ids)
    children = _split_points(sample, *split, max_distance)
    return _VPTreeNode(
        *split,
        *(_build_tree(child, leaf_rows, max_distance, shard_ids) for child in children),
    )


def _route_to_shards(
    tree: _VPTreeNode | int, points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, points
    elif len(points):
        inner, outer = _split_points(points, tree.vantage, tree.radius, max_distance)
        yield from _route_to_shards(tree.inner, inner, max_distance)
        yield from _route_to_shards(tree.outer, outer, max_distance)


def _pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield one shard's matching pairs, leaf by leaf. Pairs in an overlap region may be yielded more than once."""
    split = _find_best_split(points, max_distance) if len(points) > _LEAF_ROWS else None
    if split is not None:
        for child in _split_points(points, *split, max_distance):
            yield from _pairs(child, max_distance)
        return
    chunk_size = max(_LEAF_ROWS**2 // len(points), 1)
    for start in range(0, len(points), chunk_size):
        tail = points[start:]
        left, right = np.divmod(
            np.flatnonzero(
                np.bitwise_count(tail[:chunk_size, None] ^ tail) <= max_distance
            ),
            len(tail),
        )
        yield np.stack([tail[left], tail[right]], axis=1)[left < right]
