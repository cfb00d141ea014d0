"""Mix sources to target weights according to a curriculum, using only DataFrame functions.

Each source has a *schedule*: its weights at evenly spaced training times from 0 to 1, linearly interpolated.
The integral of the schedule is the source's overall weight, which determines its target size. The integral up to
a given time, scaled to that target, is its cumulative demand in words. A source's documents are shuffled and
repeated over epochs, and each copy is positioned at the time when cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ciranda.llm.corpus import let, unpack_row, pack_row, word_count
from ciranda.llm.running_totals import with_group_prefix_sum
from ciranda.operators.numbering import with_prefix_sum, with_row_number
from ciranda.operators.relational import lookup
from ciranda.sources.workspace import materialize


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    ``schedule`` evaluates to two or more non-negative weights. It can reference ``source``, ``source_size`` and
    ``source_rank`` (one-based, in code point order with nulls last). Sources share ``budget`` times the total size.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    """

    schedule: Column
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_ramp_schedule(weights: Sequence[float] = (1, 2, 3)) -> Column:
    """Assign linear ramps that average ``weights`` to sources round-robin. They start closer to uniform and diverge."""
    mean_weight = sum(weights) / len(weights)
    shifts = [min((mean_weight - weight) / 2, weight) for weight in weights]
    ramps = [
        lit([float(w + shift), float(w - shift)])
        for w, shift in zip(weights, shifts, strict=True)
    ]
    return array(*ramps)[((col("source_rank") - 1) % len(weights)).cast("int")]


def mix_sources(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return one row per sampled copy, with the columns of ``docs``, range-sorted by training position and then id.

    ``size`` is the document size and defaults to the word count. Documents are never split, so a source misses its
    target by at most half a document. A null source is treated as its own source. A null size counts as 0, and
    documents of size 0 are never sampled. Duplicate rows are treated as separate documents. The order depends only
    on ``doc_id`` and the seed, so it is deterministic.
    """
    copies = _with_copy_positions(docs, curriculum, size).select(
        "row", explode("positions").alias("position")
    )
    return unpack_row(copies.orderBy("position", "row.doc_id"))


def plan_mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return the sampling plan for ``mix_sources``, with one row per input row.

    Adds or replaces ``size``, ``source_size``, ``target`` and ``positions`` (the training time of each copy).
    Rows are range-sorted by first position, with unsampled rows last.
    """
    ordered = _with_copy_positions(docs, curriculum, size).orderBy(
        get("positions", 0).asc_nulls_last(), "row.doc_id"
    )
    return unpack_row(
        ordered,
        **{name: col(name) for name in ("size", "source_size", "target", "positions")},
    )


def with_training_position(mix: DataFrame) -> DataFrame:
    """Add or replace ``training_position``, each row's zero-based index across the mix's Parquet files.

    Spark reads the largest files first, so a stored mix is read back out of order. The order is recovered from file
    names and row indices, sorting only the per-file row counts. Input not backed by Parquet is materialized first.
    """
    try:
        indexed = _with_file_metadata(mix)
    except AnalysisException:
        indexed = _with_file_metadata(materialize(mix))
    row_counts = materialize(
        indexed.groupBy("file").agg((F.max("index") + 1).alias("held"))
    )
    # Part numbers can exceed five digits, so sort by name length first.
    file_offsets = materialize(
        with_prefix_sum(row_counts, "start", "held", [length("file"), "file"])
    )
    return unpack_row(
        lookup(indexed, file_offsets, "file"),
        training_position=col("start") + col("index"),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        pack_row(df),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )


def _with_copy_positions(
    docs: DataFrame, curriculum: Curriculum, size: Column | None
) -> DataFrame:
    size = coalesce(word_count() if size is None else size.cast("long"), lit(0)).alias(
        "size"
    )
    sized_docs = docs.select(
        pack_row(docs),
        "source",
        size,
        xxhash64(lit(curriculum.seed), "doc_id").alias("draw"),
    )
    source_sizes = materialize(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_row_number(source_sizes, "source_rank", [asc_nulls_last("source")])
    sources = sources.withColumn(
        "schedule", curriculum.schedule.cast("array<double>")
    ).drop("source_rank")
    sources = _with_targets(
        sources.withColumn("demand", _schedule_integral()), curriculum
    )

    epochs = f"sequence(0, {curriculum.max_epochs - 1})"
    midpoints = expr(
        f"transform({epochs}, epoch -> epoch * source_size + before + size / 2)"
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints, lambda midpoint: _time_at_share(midpoint / col("target"))
    )
    return with_group_prefix_sum(sized_docs, "source", "size", sources).withColumn(
        "positions", positions
    )


def _schedule_integral() -> Column:
    """Return the cumulative integral of ``schedule`` at each of its time points, using the trapezoidal rule."""
    return expr("""
        aggregate(
            sequence(1, size(schedule) - 1), array(0D),
            (areas, k) -> array_append(areas, areas[k - 1] + (schedule[k - 1] + schedule[k]) / 2 / (size(schedule) - 1))
        )""")


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until the budget is allocated.

    Targets are capped per source. Each pass runs one aggregation over the sources and caps at least one more.
    """
    weight = element_at("demand", -1)
    cap = col("source_size") * curriculum.max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * curriculum.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``share`` of its target.

    Finds the schedule segment containing that time, then solves a quadratic within it.
    """
    weights = col("schedule")
    demand = col("demand")
    n_segments = F.size(weights) - 1
    target_area = share * element_at(demand, -1)

    def solve_in_segment(segment: Column) -> Column:
        residual = (target_area - demand[segment]) * n_segments
        w_start = weights[segment]
        w_at_time = sqrt(
            greatest(
                w_start * w_start + 2 * (weights[segment + 1] - w_start) * residual,
                lit(0.0),
            )
        )
        return (segment + 2 * residual / (w_start + w_at_time)) / n_segments

    return let(
        F.size(F.filter(demand, lambda cumulative_area: cumulative_area < target_area))
        - 1,
        solve_in_segment,
    )
