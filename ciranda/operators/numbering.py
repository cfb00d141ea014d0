"""Row numbers, ranks and surrogate keys without sorting a whole table or group in a single task.

Rows are split into range partitions of similar size and numbered within each partition, then offset
by the row count of the preceding partitions. The partitions are materialized first, because range
boundaries are sampled and would differ between evaluations.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    last,
    lit,
)

from ciranda.operators.relational import lookup, scalar
from ciranda.sources.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
ROW_IN_PARTITION_SQL = "monotonically_increasing_id() & (shiftleft(1L, 33) - 1)"


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, restarting for each non-null ``group_by`` key. ``order_by`` must have no ties."""
    partitioned = materialize(_range_partition(df, [*group_by, *order_by]))
    if not group_by:
        # Each partition is written to its own file, so a single file needs no offset.
        offset = (
            _partition_offset(partitioned, "1")
            if len(partitioned.inputFiles()) > 1
            else lit(0)
        )
        return partitioned.withColumn(output_col, offset + expr("_row + 1")).drop(
            "_slice", "_row"
        )

    partition_stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.min("_row").alias("_first"), count("*").alias("_size")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offsets = partition_stats.select(
        *group_by, "_slice", (running_count - expr("_size + _first")).alias("_shift")
    )
    return lookup(partitioned, offsets, [*group_by, "_slice"]).selectExpr(
        *df.columns, f"_shift + _row + 1 AS {output_col}"
    )


def with_prefix_sum(
    df: DataFrame, output_col: str, weight: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of an integer ``weight`` over all preceding rows. ``order_by`` must have no ties."""
    running_total = expr(f"sum({weight})").over(
        Window.partitionBy("_slice").orderBy("_row")
    )
    partitioned = materialize(
        _range_partition(df, order_by).withColumn(
            output_col, running_total - expr(weight)
        )
    )
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, weight) + col(output_col)
    ).drop("_slice", "_row")


def with_rank(
    df: DataFrame, output_col: str, by: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank with gaps, like SQL ``RANK``, ordered by the non-null columns ``by``.

    Only distinct values are sorted, weighted by their row counts, so ties add no sorting cost.
    """
    order_by = [desc(column) if column in descending else asc(column) for column in by]
    offsets = with_prefix_sum(
        df.groupBy(*by).agg(count("*").alias("_ties")), "_earlier", "_ties", order_by
    )
    return lookup(df, offsets, by).selectExpr(
        *df.columns, f"_earlier + 1 AS {output_col}"
    )


def with_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    existing: DataFrame | None,
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order_by`` order, starting after the maximum key in ``existing``."""
    numbered = with_row_number(df, key, order_by)
    if existing is None:
        return numbered
    return numbered.withColumn(
        key, col(key) + scalar(existing, f"coalesce(max({key}), 0)")
    )


def asof_join(df: DataFrame, changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add the key's latest value from ``changes`` before each row's ``time_col``, or null if there is none.

    ``changes`` contains the key, the time column and one non-null value column. Values are forward-filled
    across range partition boundaries, so a hot key can span multiple partitions without causing skew.
    """
    (value_col,) = changes.drop(key, time_col).columns
    partitioned = materialize(
        _range_partition(
            df.unionByName(changes, allowMissingColumns=True), [key, time_col]
        )
    )
    last_value = expr(
        f"max_by({value_col}, _row) FILTER (WHERE {value_col} IS NOT NULL) AS _end"
    )
    partition_ends = partitioned.groupBy(key, "_slice").agg(last_value)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = partition_ends.select(
        key, "_slice", last("_end", True).over(preceding_window).alias("_carried")
    ).dropna()
    latest_in_partition = last(value_col, True).over(
        Window.partitionBy(key, "_slice").orderBy("_row")
    )
    filled = (
        partitioned.withColumn("_latest", latest_in_partition)
        .filter(isnull(value_col))
        .join(carryover, [key, "_slice"], "left")
    )
    return filled.select(*df.columns, coalesce("_latest", "_carried").alias(value_col))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _slice", f"{ROW_IN_PARTITION_SQL} AS _row"
    )


def _partition_offset(partitioned: DataFrame, weight: str) -> Column:
    """Return the total weight of all preceding partitions. Collects one value per shuffle partition to the driver."""
    totals = dict(partitioned.groupBy("_slice").agg(expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
