import math

import numpy as np
import pyarrow as pa
import pytest

from ciranda.llm.embedding_dedup import GraphSettings, find_embedding_groups
from ciranda.llm.jobs import embedding_duplicates
from ciranda.llm.vector_graph import robust_prune
from tests.llm.brute_force import find_connected_components
from tests.llm.rows import write_tables
from tests.support.comparing import to_multiset


def make_embeddings_table(rows: list[tuple]) -> pa.Table:
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return pa.table(
        {
            "vec_id": ids,
            "embedding": vectors,
            "vector": ids,
            "node": ids,
            "n_links": ids,
        }
    )


def make_unit_vector(radians: float) -> list[float]:
    return [math.cos(radians), math.sin(radians)]


def generate_near_duplicate_vectors(seed: int) -> np.ndarray:
    """Generate random vectors, noisy copies on both sides of the threshold, and a dense cluster (a third of rows)."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(900, 32))
    noisy_copies = base[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0.1, 0.4, (300, 1)
    )
    return np.vstack(
        [
            base,
            noisy_copies,
            base[-1] + 0.1 * rng.normal(size=(550, 32)),
            base[[5] * 50],
        ]
    )


def compute_expected_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_pruning_drops_edge_covered_by_nearer_neighbour():
    sources, targets = robust_prune(
        np.array([make_unit_vector(a) for a in (0, 0.1, 0.2, -0.3)], np.float32), 3, 1.2
    )
    assert sorted(targets[sources == 0]) == [1, 3]


@pytest.mark.side_by_side
def test_recall_with_dense_cluster_split_across_shards(cluster_like):
    vectors = generate_near_duplicate_vectors(1)
    adjacency = compute_expected_adjacency(vectors)
    embeddings_df = cluster_like.createDataFrame(
        make_embeddings_table(list(enumerate(vectors)))
    ).repartition(3)
    actual = sorted(
        find_embedding_groups(
            embeddings_df, settings=GraphSettings(shard_rows=200)
        ).collect()
    )
    counts = np.array([row.n_links for row in actual])
    expected = adjacency.sum(axis=1)
    assert (counts <= expected).all() and counts.sum() >= 0.98 * expected.sum()
    assert (
        np.mean(counts[expected > 0] / expected[expected > 0]) >= 0.97
        and actual[0].recall >= 0.97
    )
    assert np.mean(counts[expected == 1]) >= 0.95
    roots = find_connected_components(len(vectors), lambda i, j: adjacency[i, j])
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert np.mean([row.component_id == roots[row.vec_id] for row in actual]) >= 0.99


@pytest.mark.side_by_side
def test_audit_widens_search_when_recall_is_too_low(spark):
    vectors = generate_near_duplicate_vectors(2)[:1200]
    narrow_settings = GraphSettings(
        shard_rows=40, degree=2, probes=2, beam=1, min_recall=0.995
    )
    actual = find_embedding_groups(
        spark.createDataFrame(make_embeddings_table(list(enumerate(vectors)))),
        settings=narrow_settings,
    ).collect()
    assert (
        sum(row.n_links for row in actual)
        >= 0.995 * compute_expected_adjacency(vectors).sum()
    )


@pytest.mark.side_by_side
def test_handles_edge_case_vectors_transitive_links_and_threshold_boundary(
    spark, output
):
    inside = math.acos(0.95 + 1e-10)
    outside = math.acos(0.95 - 1e-10)
    rows = [
        (i + 1, make_unit_vector(angle))
        for i, angle in enumerate([0, inside, 2 * inside, 2 * inside + outside])
    ]
    rows += [
        (5, [-1e200, 0]),
        (5, [-1e200, 0]),
        (6, [-1e-200, 0]),
        (None, [-2, 0]),
        (7, [1, 0, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [None, 1], [math.nan, 1], [math.inf, 1]] * 2
    source = write_tables(
        output,
        embeddings=make_embeddings_table(rows + list(enumerate(invalid_vectors, 10))),
    )
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (7, 0, 7, True),
    ]
    expected += [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)]
    assert to_multiset(
        embedding_duplicates(spark, source).drop("recall")
    ) == to_multiset(expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    assert to_multiset(
        find_embedding_groups(spark.createDataFrame(make_embeddings_table(rows)))
    ) == to_multiset((1, 0, 1, 1.0) for _ in rows)
