from collections import Counter

import pyarrow as pa
import pytest

from ciranda.sources.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.brute_force import make_bpe_encoder, multilingual_ranks, pack_token_ids
from tests.llm.rows import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_documents_table,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support.comparing import to_multiset

pytestmark = pytest.mark.side_by_side


def make_labels_table(trusted_ids: range) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(trusted_ids, pa.int64()),
            "quality": pa.array([1] * len(trusted_ids), pa.int32()),
        }
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, output):
    clean = {i: generate_text(i, 3000 if i == 1 else 120) for i in range(90)}
    passage = generate_text(500, 60)
    # Simulate low-quality text with uppercase letters and exclamation marks.
    low_quality = {
        100 + i: generate_text(100 + i, 100).upper().replace(" ", "!! ")
        for i in range(20)
    }
    duplicates = {200: clean[0], 201: clean[1] + " more"}
    overlapping = {
        300: f"{generate_text(300, 90)},{passage};{generate_text(301, 90)}",
        302: f"{generate_text(302, 90)}.{passage}:{generate_text(303, 90)}",
    }
    texts = clean | low_quality | duplicates | overlapping
    rows = [
        (doc_id, text, "xx", "b" if doc_id % 10 == 2 else "a", len(text))
        for doc_id, text in texts.items()
    ]
    source_dir = write_tables(
        output,
        documents=make_documents_table(rows),
        labels=make_labels_table(range(0, 90, 2)),
    )

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    results = []
    for _, stage in STAGES:
        assert docs.columns == DOCUMENT_SCHEMA.names
        docs = materialize(stage(spark, docs, source_dir))
        results.append(docs.collect())
    filtered, deduplicated, without_repeats, mixed, encoded = results

    assert {row.doc_id for row in filtered} == texts.keys() - low_quality.keys()
    assert {row.doc_id for row in deduplicated} == clean.keys() | overlapping.keys()
    expected_texts = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in without_repeats} == {
        doc_id: (t, len(t)) for doc_id, t in expected_texts.items()
    }
    sample_counts = Counter(row.doc_id for row in mixed)
    assert all(
        sample_counts[doc_id] == 3 if doc_id % 10 == 2 else sample_counts[doc_id] <= 1
        for doc_id in expected_texts
    )
    encode = make_bpe_encoder(multilingual_ranks())
    assert Counter(row.doc_id for row in encoded) == sample_counts
    assert all(
        row.token_ids == pack_token_ids(encode(expected_texts[row.doc_id]))
        for row in encoded
    )
    assert all(4 * row.n_tokens == len(row.token_ids) for row in encoded)


def test_encoding_preserves_mix_order(cluster_like, output):
    (_, mix), (_, encode) = STAGES[-2:]
    rows = [(i, generate_text(i, 5 + i % 40), "xx", "abc"[i % 3]) for i in range(300)]
    mixed_df = mix(cluster_like, make_documents_df(cluster_like, rows), output)
    encoded_df = encode(cluster_like, materialize(mixed_df), output)
    assert to_multiset(encoded_df.select("training_position", "doc_id")) == to_multiset(
        enumerate(row.doc_id for row in mixed_df.collect())
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(spark, output, name):
    source_dir = write_tables(output, labels=make_labels_table(range(100, 103)))
    result_df = dict(STAGES)[name](
        spark, make_documents_df(spark, make_edge_case_rows()), source_dir
    )
    assert {"doc_id", "lang", "source"} <= set(result_df.columns)
    assert (rows := result_df.collect()) and preserves_extra_columns(rows)


@pytest.mark.parametrize("rows", [[], [(1, "only one")]])
def test_pipeline_handles_empty_and_single_row_input(spark, output, rows):
    result_df = run(
        spark,
        write_tables(
            output,
            documents=make_documents_table(rows),
            labels=make_labels_table(range(0)),
        ),
    )
    assert [(row.doc_id, row.n_tokens) for row in result_df.collect()] == [
        (1, 2)
    ] * len(rows)
