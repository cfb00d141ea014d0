"""Per-group prefix sums in a deterministic pseudo-random order, for groups of any size.

The leading bits of a row's 64-bit ``draw`` split its group into 65,536 buckets (``stretch``), each summed by a
window function. Bucket totals are summed the same way, in blocks of 256 (``section``), to give each bucket its
starting offset. Nothing is sampled, so results are reproducible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, struct

_BITS_PER_LEVEL = 8


def with_group_prefix_sum(
    df: DataFrame, group_col: str, weight_col: str, group_attrs: DataFrame | None = None
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col`` within each ``group_col``, ordered by ``draw``.

    Null keys form one group, and ties on ``draw`` are broken by weight. The columns of ``group_attrs``, which has one
    row per group, are attached at the block level to avoid a skewed join on the group key.
    """
    block_key = struct(
        col(group_col), shiftright("draw", 64 - _BITS_PER_LEVEL).alias("number")
    ).alias("section")
    bucketed = df.withColumn(
        "stretch",
        struct(block_key, shiftright("draw", 64 - 2 * _BITS_PER_LEVEL).alias("number")),
    )
    buckets = (
        bucketed.groupBy("stretch")
        .agg(F.sum(weight_col).alias("total"))
        .select("*", "stretch.section")
    )
    blocks = buckets.groupBy("section").agg(F.sum("total").alias("total"))
    blocks = blocks.select(
        "section",
        _exclusive_prefix_sum("total", f"section.{group_col}", "section.number").alias(
            "start"
        ),
    )
    if group_attrs is not None:
        blocks = blocks.join(
            group_attrs, col(f"section.{group_col}").eqNullSafe(col(group_col))
        ).drop(group_col)
    bucket_start = col("start") + _exclusive_prefix_sum(
        "total", "section", "stretch.number"
    )
    offsets = (
        buckets.join(blocks, "section")
        .withColumn("start", bucket_start)
        .drop("section", "total")
    )
    local_sums = bucketed.withColumn(
        "before", _exclusive_prefix_sum(weight_col, "stretch", "draw", weight_col)
    )
    return (
        local_sums.join(offsets, "stretch")
        .withColumn("before", expr("start + before"))
        .drop("stretch", "start")
    )


def _exclusive_prefix_sum(
    weight_col: str, partition_col: str, *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - col(weight_col)
