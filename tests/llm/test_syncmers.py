from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from ciranda.llm.syncmers import (
    SMER_BYTES,
    KMER_BYTES,
    fingerprint,
    likeness,
    matching_positions,
    syncmer_anchors,
)
from tests.llm.rows import make_documents_df, make_edge_case_rows, generate_text

pytestmark = pytest.mark.side_by_side


def signed_hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data, 42), signed=True)


def compute_expected_anchors(text: str | None, k: int, s: int) -> list[tuple[int, int]]:
    data = (text or "").encode()
    smer_hashes = [signed_hash(data[i : i + s]) for i in range(len(data) - s + 1)]
    kmers = (smer_hashes[i : i + k - s + 1] for i in range(len(data) - k + 1))
    closed_syncmer_offsets = [
        i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
    ]
    return [(i, signed_hash(data[i : i + k])) for i in closed_syncmer_offsets] or [
        (0, signed_hash(data))
    ]


@pytest.mark.parametrize(("k", "s"), [(KMER_BYTES, SMER_BYTES), (7, 2), (4, 3)])
def test_anchors_match_brute_force_on_edge_case_rows(spark, k, s):
    rows = [
        *make_edge_case_rows(),
        *(
            (size, generate_text(size, 1000)[:size])
            for size in (k - 1, k, k + 1, 4095 + k, 4096 + k)
        ),
    ]
    results = (
        make_documents_df(spark, rows)
        .select("text", syncmer_anchors(col("text"), k, s))
        .collect()
    )
    assert len(results) == len(rows)
    for text, anchors in results:
        assert anchors == compute_expected_anchors(text, k, s)
        assert all(
            current.position - previous.position <= k - s
            for previous, current in pairwise(anchors)
        )


def test_shared_passage_matches_at_constant_offset_regardless_of_context(spark):
    passage = generate_text(1, 200)[:900]
    left_text = generate_text(2, 200)[:900] + passage
    right_text = generate_text(3, 200)[:123] + passage + generate_text(4, 200)[:777]
    pairs = [
        (0, left_text, right_text),
        (1, left_text, left_text),
        (2, left_text, generate_text(5, 300)),
        (3, None, ""),
        (4, "ab", "ba"),
    ]
    left_anchors = syncmer_anchors(col("text"))
    right_anchors = syncmer_anchors(col("lang"))
    comparison_df = make_documents_df(spark, pairs).select(
        "doc_id",
        likeness(left_anchors, right_anchors).alias("likeness"),
        (fingerprint(left_anchors) == fingerprint(right_anchors)).alias("same"),
        matching_positions(left_anchors, right_anchors).alias("matches"),
    )
    results = sorted(comparison_df.collect())
    assert [row.likeness for row in results] == [
        pytest.approx(1 / 3, abs=0.05),
        1,
        0,
        1,
        0,
    ]
    assert [row.same for row in results] == [False, True, False, True, False]
    assert {match.position - match.other_position for match in results[0].matches} == {
        900 - 123
    }
    assert (
        len(results[0].matches) >= (900 - KMER_BYTES) // (KMER_BYTES - SMER_BYTES)
        and results[2].matches == []
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, [])
        .select(fingerprint(syncmer_anchors(col("text"))))
        .collect()
        == []
    )
