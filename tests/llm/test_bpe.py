import random
import sys
from hashlib import sha256
from itertools import product

import pytest
import regex
from pyspark.sql.functions import lit

from ciranda.llm.bpe import decode_documents, encode_documents
from ciranda.llm.jobs import bpe_round_trip
from tests.llm.brute_force import make_bpe_encoder, multilingual_ranks, pack_token_ids
from tests.llm.rows import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

pytestmark = pytest.mark.side_by_side


def assert_round_trip(
    spark, rows: list[tuple], ranks: dict[bytes, int], leaf_bytes: int
) -> None:
    docs = make_documents_df(spark, rows).withColumn("token_ids", lit(0))
    actual = decode_documents(
        encode_documents(docs, ranks, leaf_bytes), ranks
    ).collect()
    encode = make_bpe_encoder(ranks)
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert row.token_ids == pack_token_ids(encode(row.text or "")), repr(row.text)[
            :200
        ]
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("leaf_bytes", [1, 12])
def test_encoding_matches_tiktoken_for_edge_case_and_random_texts(spark, leaf_bytes):
    rng = random.Random(leaf_bytes)
    fragments = [
        *"  \n\n\t'sdlthe1.,é日😀\xa0\u2003\x1c\x85\ufeff",
        "ll",
        "ing",
        "tion",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)]
    texts += [generate_text(9, 4000).replace(" ", ""), "日本語" * 500, "1" * 1001]
    assert_round_trip(
        spark,
        [*make_edge_case_rows(), *enumerate(texts)],
        multilingual_ranks(),
        leaf_bytes,
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # Each prefix merges with any following byte in the same pre-token, so the ids reveal the character's class.
    tokens = [
        prefix + bytes([value])
        for prefix in (b"", b"a", b"1", b"!")
        for value in range(256)
    ]
    probes = [f"a{character}1{character}!{character}" for character in assigned_chars]
    rows = [
        (offset, "".join(probes[offset : offset + 500]))
        for offset in range(0, len(probes), 500)
    ]
    assert_round_trip(
        spark, rows, {token: rank for rank, token in enumerate(tokens)}, 12
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_chunk_merging_is_exact_for_arbitrary_rank_order(spark, seed):
    rng = random.Random(seed)
    merged_tokens = [
        "".join(letters).encode()
        for size in range(2, 7)
        for letters in product("ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(merged_tokens, 90)
    texts = [
        "".join(rng.choices("ab", [seed**3, 1], k=rng.randint(1, 400)))
        for _ in range(300)
    ]
    assert_round_trip(
        spark,
        list(enumerate(texts)),
        {token: rank for rank, token in enumerate(tokens)},
        2,
    )


def test_boundary_merge_can_propagate_through_entire_chunk(spark):
    ranks = {bytes([value]): value for value in range(256)} | {b"aa": 256}
    assert_round_trip(spark, [(size, "a" * size) for size in (6, 1002, 4095)], ranks, 3)


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, [], multilingual_ranks(), 12)


def test_job_matches_tiktoken_on_sample_data(spark, sample):
    encode = make_bpe_encoder(multilingual_ranks())
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in read_rows(sample)
        for ids in [encode(row["text"])]
    ]
    assert sorted(bpe_round_trip(spark, sample).collect()) == sorted(expected)
