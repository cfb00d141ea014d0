import random
from hashlib import sha256

import numpy as np
import pytest

from ciranda.llm.jobs import repeated_passages
from ciranda.llm.suffix_buckets import (
    pack_sortable_tokens,
    find_anchors,
    multikey_quicksort,
)
from ciranda.llm.suffix_dedup import (
    _PrefixHashTracker,
    remove_repeats,
    with_repeated_spans,
)
from tests.llm.brute_force import get_segments_outside_spans, repeated_spans
from tests.llm.rows import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support.comparing import to_multiset
from tests.support.sessions import create_session


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **size_options: int
) -> None:
    expected_spans = repeated_spans([row[1] for row in rows], min_length)
    results = with_repeated_spans(
        make_documents_df(spark, rows), min_length, **size_options
    ).collect()
    assert preserves_extra_columns(results)
    expected = to_multiset(
        (row[0], spans) for row, spans in zip(rows, expected_spans, strict=True)
    )
    assert to_multiset((row.doc_id, row.repeated_spans) for row in results) == expected


def test_multikey_quicksort_orders_rows_as_bytes():
    rows = np.random.default_rng(0).choice(
        np.array([0, 1, 255], np.uint8), (3000, 21), p=[0.9, 0.05, 0.05]
    )
    assert [
        row.tobytes() for row in rows[multikey_quicksort(pack_sortable_tokens(rows))]
    ] == sorted(row.tobytes() for row in rows)


def test_long_periodic_run_yields_few_suffixes_to_sort():
    data = np.frombuffer(b"a" * 100_000 + b"xyz" * 30_000, np.uint8)
    assert len(set(find_anchors(data, np.array([0, len(data)]), 200).original)) < 500


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("length", "letters"), [(7, "abcde"), (16, "ab"), (33, "a" * 9 + "\0")]
)
def test_dense_repeats_are_exact_across_many_buckets(cluster_like, length, letters):
    rng = random.Random(length)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(150)]
    texts += [
        f"{generate_text(size, 3)}{'xyz'[: size % 3 + 1] * size}{generate_text(-size, 3)}"
        for size in range(3, 60)
    ]
    assert_matches_brute_force(
        cluster_like, list(enumerate(texts)), length, bucket_rows=250
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("max_tasks", [2, 1000])
def test_common_line_is_split_across_buckets_without_losing_matches(
    cluster_like, max_tasks
):
    # The words before the common line are shared only by pairs of documents, whose suffixes sort far apart.
    common_line = generate_text(0, 60)[:170]
    rows = [
        (
            i,
            f"{generate_text(1000 + i, 30)} {generate_text(i // 2 + 1, 9)}{common_line}{generate_text(2000 + i, 30)}",
        )
        for i in range(301)
    ]
    assert_matches_brute_force(
        cluster_like, rows, 200, bucket_rows=70, max_tasks=max_tasks
    )


def test_task_emits_repeated_prefix_hash_only_twice():
    tracker = _PrefixHashTracker()
    emit_masks = [
        tracker.send(np.array([-batch, 7, 100 + batch])).tolist() for batch in range(5)
    ]
    assert emit_masks == [[True, batch < 2, True] for batch in range(5)]


@pytest.mark.side_by_side
def test_finds_repeated_passages_across_single_row_batches(spark):
    single_row_batch_session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    passages = [
        generate_text(copies, 50) for copies in (1, 2, 3, 7, 40) for _ in range(copies)
    ]
    rows = [
        (i, f"{generate_text(100 + i, 9)} {passage} {generate_text(200 + i, 9)}")
        for i, passage in enumerate(passages)
    ]
    assert_matches_brute_force(single_row_batch_session, rows, 200)


@pytest.mark.side_by_side
def test_length_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    first_text, second_text, split_text = (
        generate_text(seed, 90) for seed in (11, 12, 13)
    )
    texts = [
        f"<{first_text[:200]}>",
        f"[{first_text[:200]}]",
        f"<{second_text[:199]}>",
        f"[{second_text[:199]}]",
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "z" * 200,
        "q" * 201,
    ]
    results = (
        with_repeated_spans(make_documents_df(spark, enumerate(texts), partitions=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.repeated_spans for row in results] == [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
        [],
        [],
        [],
        [(0, 201)],
    ]


@pytest.mark.side_by_side
def test_edge_case_rows_match_brute_force(cluster_like):
    assert_matches_brute_force(
        cluster_like, make_edge_case_rows(), 200, bucket_rows=100
    )


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200, bucket_rows=100)


@pytest.mark.side_by_side
def test_remove_repeats_preserves_nulls_and_character_boundaries(spark):
    # The characters adjacent to the passage differ between the two documents but share some UTF-8 bytes.
    passage = generate_text(20, 60)
    rows = [
        *make_edge_case_rows(),
        (200, f"xé{passage}😀 left"),
        (201, f"yũ{passage}😁 right"),
    ]
    spans = repeated_spans([row[1] for row in rows], 200)
    expected = [
        (
            row[0],
            row[1]
            and "".join(
                segment.decode(errors="ignore")
                for segment in get_segments_outside_spans(row[1], row_spans)
            ),
        )
        for row, row_spans in zip(rows, spans, strict=True)
    ]
    docs = make_documents_df(spark, rows)
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns and to_multiset(
        result_df.select("doc_id", "text")
    ) == to_multiset(expected)
    assert expected[-2:] == [(200, "x left"), (201, "y right")]


@pytest.mark.side_by_side
def test_job_matches_brute_force_on_sample(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    docs = read_rows(source_dir)
    expected = []
    for row, spans in zip(
        docs, repeated_spans([row["text"] for row in docs], 200), strict=True
    ):
        size = len(row["text"].encode())
        retained_bytes = b"".join(get_segments_outside_spans(row["text"], spans))
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(retained_bytes),
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert to_multiset(repeated_passages(spark, source_dir)) == to_multiset(expected)


def test_documents_are_shuffled_once(cluster_like, data_dir, capsys):
    result_df = repeated_passages(cluster_like, str(data_dir / "sf0.001"))
    result_df.collect()
    result_df.explain()
    executed_plan, _, _ = capsys.readouterr().out.partition("Initial Plan")
    assert executed_plan.count("FileScan parquet [doc_id") == 1
