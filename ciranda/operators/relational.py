"""Skew-tolerant unions, joins and top-N selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that a hot key in ``rows`` can always be split across multiple tasks.

    Adaptive query execution (AQE) splits a skewed partition only if the join's shuffles are not
    shared with an adjacent operator. A plain join qualifies unless an input was just grouped or
    joined on the same key, or the result is about to be. Wrapping the join keys, before and after
    the join, in a no-op expression that is opaque to the optimizer ensures it always qualifies.
    Spark still broadcasts ``other`` instead when it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)

    def wrap_join_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"greatest({c}, NULL) AS {c}" if c in join_keys else c
                for c in df.columns
            )
        )

    return wrap_join_keys(
        wrap_join_keys(rows).join(wrap_join_keys(other), join_keys, how)
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group, optionally with their row number in the column named by ``rank``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark also
    applies the limit before the shuffle, so a skewed group is never sent to one task in full.
    """
    rank_col = rank or "_place"
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").drop("_place")


def scalar(rows: DataFrame, agg_expr: str) -> Column:
    """Return an aggregate over ``rows`` as a scalar subquery, which Spark evaluates once."""
    return rows.selectExpr(agg_expr).scalar()
