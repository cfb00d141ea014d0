import numpy as np
import pyarrow as pa
import pytest

from ciranda.llm.jobs import simhash_groups
from ciranda.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import find_connected_components, compute_simhash
from tests.llm.rows import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support.comparing import to_multiset

pytestmark = pytest.mark.side_by_side


def compute_simhash_clusters(texts: list[str | None]) -> tuple[list[int], list[int]]:
    fingerprints = [compute_simhash(text) for text in texts]
    return fingerprints, find_connected_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2,
    )


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_hamming_pairs_are_exact_across_shards_and_in_dense_cluster(
    cluster_like, max_distance
):
    rng = np.random.default_rng(max_distance)
    random_hashes = rng.integers(0, 2**64, 1500, np.uint64)
    base_hashes = np.concatenate(
        [random_hashes[:1000], np.full(1500, random_hashes[0])]
    )
    bit_flips = np.uint64(1) << rng.integers(0, 64, (4, len(base_hashes)), np.uint64)
    perturbed_hashes = base_hashes ^ np.bitwise_or.reduce(
        bit_flips * (rng.random(bit_flips.shape) < 0.7), axis=0
    )
    hashes = np.unique(np.concatenate([random_hashes, perturbed_hashes]).view(np.int64))
    within_distance = (
        np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= max_distance
    )
    expected = hashes[np.argwhere(np.triu(within_distance, 1))].tolist()

    nodes_df = cluster_like.createDataFrame(pa.table({"node": hashes})).repartition(3)
    assert to_multiset(
        find_hamming_pairs(nodes_df, max_distance, shard_rows=900, sample_rows=2000)
    ) == to_multiset(expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(cluster_like):
    long_text = generate_text(1, 40_000)
    rows = [
        *make_edge_case_rows(),
        (50, long_text + " more"),
        (None, "ONE"),
        (60, long_text.upper()),
    ]
    fingerprints, roots = compute_simhash_clusters([row[1] for row in rows])
    ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots, strict=True)
            if row_root == root
        ]
        for root in roots
    }
    min_id_by_root = {
        root: min((doc_id for doc_id in members if doc_id is not None), default=None)
        for root, members in ids_by_root.items()
    }
    docs = make_documents_df(cluster_like, rows)

    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], fingerprint, min_id_by_root[root])
        for row, fingerprint, root in zip(rows, fingerprints, roots, strict=True)
    )
    assert {
        component for doc_id, _, component in actual if doc_id in (50, 60, 100)
    } == {50}

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_extra_columns(
        deduplicated := deduplicated.collect()
    )
    assert to_multiset([row.doc_id] for row in deduplicated) == to_multiset(
        [doc_id] for doc_id in min_id_by_root.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample):
    docs = sorted(read_rows(sample), key=lambda row: row["doc_id"])
    fingerprints, roots = compute_simhash_clusters([row["text"] for row in docs])
    expected = [
        (docs[i]["doc_id"], f"{fingerprints[i]:016x}", docs[root]["doc_id"])
        for i, root in enumerate(roots)
    ]
    assert sorted(simhash_groups(spark, sample).collect()) == expected
