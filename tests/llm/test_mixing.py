from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, lit

from ciranda.llm.jobs import curriculum_mix
from ciranda.llm.mixing import (
    Curriculum,
    mix_sources,
    plan_mix,
    cyclic_ramp_schedule,
    with_training_position,
)
from tests.llm.brute_force import split_words
from tests.llm.rows import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    read_rows,
)
from tests.support.comparing import to_multiset

pytestmark = pytest.mark.side_by_side


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows: list[dict]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row["size"] == len(split_words(row["text"])) and len(row["positions"]) <= 3
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * len(row["positions"])
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 600 words, c is capped at 30; redistribution pushes b over its cap of 300, and a gets the remaining 270.
    counts = {"a": 490, "b": 100, "c": 10}
    rows = [
        (hash((ord(source), i)), "word", None, source)
        for source in counts
        for i in range(counts[source])
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), Curriculum(cyclic_ramp_schedule())
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 270,
        "b": 300,
        "c": 30,
    }


def test_output_order_follows_schedules(cluster_like):
    rows = [(i, "word", None, "early" if i % 2 else "late") for i in range(2000)]
    schedule = expr("if(source = 'early', array(2, 1, 0), array(0, 1, 2))")
    order = [
        row.source
        for row in mix_sources(
            make_documents_df(cluster_like, rows), Curriculum(schedule)
        ).collect()
    ]
    late_by_quarter = [
        order[start : start + 500].count("late") for start in range(0, 2000, 500)
    ]
    assert late_by_quarter == pytest.approx([62.5, 187.5, 312.5, 437.5], abs=1.5)


def test_training_position_restores_write_order_when_largest_files_are_read_first(
    cluster_like, output
):
    increasing_size_df = cluster_like.range(600, numPartitions=6).selectExpr(
        "id", "repeat(sha(string(id)), int(id)) AS _metadata"
    )
    increasing_size_df.write.parquet(output)
    stored_df = cluster_like.read.parquet(output)
    assert [row.id for row in stored_df.collect()] != list(range(600))
    assert to_multiset(
        with_training_position(stored_df).select("id", "training_position")
    ) == to_multiset(enumerate(range(600)))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_training_position_follows_row_order_for_in_memory_input(spark, rows):
    docs = (
        make_documents_df(spark, rows)
        .withColumn("training_position", lit("x"))
        .orderBy(desc("doc_id"))
    )
    results = with_training_position(docs).orderBy("training_position").collect()
    assert [(row.training_position, row.doc_id) for row in results] == list(
        enumerate(r.doc_id for r in docs.collect())
    )
    assert preserves_extra_columns(results)


def test_source_is_not_sampled_while_weight_is_zero(spark):
    curriculum = Curriculum(
        expr("if(source = 'off', array(0, 0), array(1, 0, 0, 1))"), budget=0.5
    )
    rows = [(i, "word", None, "on" if i % 2 else "off") for i in range(200)]
    planned = plan_mix(make_documents_df(spark, rows), curriculum).collect()
    assert all(len(row.positions) == (row.source == "on") for row in planned)
    positions = [position for row in planned for position in row.positions]
    assert positions == sorted(positions) and not any(
        1 / 3 < position < 2 / 3 for position in positions
    )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, cluster_like):
    curriculum = Curriculum(cyclic_ramp_schedule())
    planned = plan_mix(
        make_documents_df(cluster_like, make_edge_case_rows()).withColumn(
            "size", lit("x")
        ),
        curriculum,
    ).collect()
    assert len(planned) == len(make_edge_case_rows()) and preserves_extra_columns(
        planned
    )
    assert_meets_targets([row.asDict() for row in planned])
    replanned_df = plan_mix(
        make_documents_df(spark, reversed(make_edge_case_rows()), partitions=1),
        curriculum,
    )
    assert to_multiset(replanned_df.select("doc_id", "positions")) == to_multiset(
        (row.doc_id, row.positions) for row in planned
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    assert (
        mix_sources(
            make_documents_df(spark, rows), Curriculum(cyclic_ramp_schedule())
        ).collect()
        == []
    )


def test_job_meets_targets_on_sample(spark, sample):
    by_id = {
        row.doc_id: row.asDict() for row in curriculum_mix(spark, sample).collect()
    }
    assert all(
        row["taken"] == row["size"] * len(row["positions"]) for row in by_id.values()
    )
    assert_meets_targets([row | by_id[row["doc_id"]] for row in read_rows(sample)])
