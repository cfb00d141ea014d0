"""Repartition large tables based on row count."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Session config key for the target number of rows per task in aggregations, joins and sorts.
ROWS_PER_TASK_CONF = "spark.ciranda.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

# Enough samples to estimate a task's row count to within a few percent.
_SAMPLES_PER_TASK = 1000


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))


def compute_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return 1 if the rows fit in one task, otherwise a partition count rounded up to a multiple of the core count."""
    num_tasks = row_count / rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return ceil(num_tasks / num_cores) * num_cores if num_tasks > 1 else 1


def repartition_if_needed(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is greater than 1; otherwise return ``df`` unchanged."""
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def repartition_by_row_count(
    df: DataFrame,
    *keys: str,
    like: DataFrame | None = None,
    otherwise: str | None = None,
) -> DataFrame:
    """Repartition by ``keys`` so that the number of rows per task stays bounded as the table grows.

    Spark sizes tasks by bytes, so one task can receive tens of millions of narrow, well-compressed rows. After
    this shuffle, aggregations and windows whose key includes ``keys``, and plain joins on them, need no other.

    The row count is estimated eagerly by sampling the keys of ``df``, or of ``like`` if given as a cheaper
    source. ``df`` is returned unchanged if it fits in one task. It is also unchanged if a single hot key would
    exceed the per-task target, since Spark's partial aggregation and skew splitting handle that better, unless
    ``otherwise`` names a finer-grained partition key to fall back on.
    """
    spark = df.sparkSession
    target_rows = rows_per_task(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / target_rows)
    key_counts = (
        (df if like is None else like)
        .select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
    )
    sample_stats = key_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    num_partitions, largest_key_partitions = (
        compute_num_partitions(spark, count / fraction) for count in sample_stats
    )
    if largest_key_partitions > 1:
        return repartition_by_row_count(df, otherwise, like=like) if otherwise else df
    return repartition_if_needed(df, num_partitions, *keys)
