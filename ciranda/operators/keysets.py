"""Exact integer key sets stored as bitmaps. Each row has a ``word`` index and the ``bits`` for 64 consecutive keys.

Generated keys are mostly consecutive, so a bitmap is up to 64 times smaller than the raw keys and is
largely built by map-side aggregation. Sparse keys take one row each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    shiftright,
    xxhash64,
)

from ciranda.operators.numbering import with_prefix_sum
from ciranda.operators.partitioning import (
    repartition_if_needed,
    rows_per_task,
    repartition_by_row_count,
    compute_num_partitions,
)
from ciranda.sources.workspace import materialize

# Each task expands this many bitmap words into keys, producing at most a few million rows.
_WORDS_PER_TASK = 25_000


def build_key_bitmap(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of ``key`` values per ``group_cols`` group. The ``rows`` column counts input rows per word."""
    return df.groupBy(*group_cols, shiftright(key, 6).alias("word")).agg(
        *_bitmap_aggregates(key)
    )


def build_partitioned_key_bitmap(
    df: DataFrame, key: str, *group_cols: str
) -> DataFrame:
    """Build the same bitmap as ``build_key_bitmap``, with bounded partition sizes even for sparse keys.

    The word count is estimated eagerly. Repartitioning gives up map-side aggregation, so it is only done
    if the words would exceed the per-task row limit at Spark's default parallelism.
    """
    spark = df.sparkSession
    keyed_df = df.select(key, *group_cols, shiftright(key, 6).alias("word"))
    (num_words,) = keyed_df.select(
        approx_count_distinct(xxhash64(*group_cols, "word"))
    ).first()
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if num_words > default_tasks * rows_per_task(spark):
        keyed_df = repartition_if_needed(
            keyed_df, compute_num_partitions(spark, num_words), "word"
        )
    return keyed_df.groupBy(*group_cols, "word").agg(*_bitmap_aggregates(key))


def count_distinct_keys() -> Column:
    """Return an aggregate expression that counts the keys in a bitmap."""
    return expr("sum(bit_count(bits))")


def anti_join_bitmaps(df: DataFrame, key: str, bitmaps_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in any of the bitmaps.

    The merged bitmap is materialized so that Spark knows its size and can broadcast it when small enough,
    which avoids shuffling ``df``. A bitmap with more words than the per-task row limit is too large to
    broadcast, so ``df`` is repartitioned according to its row count before the join.
    """
    merged_df = materialize(
        bitmaps_df.groupBy(col("word").alias("_word")).agg(
            bit_or("bits").alias("_bits")
        )
    )
    keyed_df = df.withColumn("_word", shiftright(key, 6))
    if merged_df.count() > rows_per_task(df.sparkSession):
        keyed_df = repartition_by_row_count(keyed_df, "_word")
    return (
        keyed_df.join(merged_df, "_word", "left")
        .filter(f"_bits IS NULL OR getbit(_bits, int({key} & 63)) = 0")
        .selectExpr(*df.columns)
    )


def bitmap_difference(bitmap_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return a bitmap of the keys that are in ``bitmap_df`` but not in ``other_df``."""
    return (
        bitmap_df.join(
            other_df.selectExpr("word", "bits AS other_bits"), "word", "left"
        )
        .selectExpr("word", "bits & ~coalesce(other_bits, 0) AS bits")
        .filter("bits <> 0")
    )


def enumerate_keys(bitmap_df: DataFrame) -> DataFrame:
    """Return each ``key`` in a bitmap with its one-based ``position`` in ascending order. Only the words are sorted."""
    words_df = with_prefix_sum(
        bitmap_df.select("word", "bits"), "earlier", "bit_count(bits)", ["word"]
    )
    return (
        words_df.repartition(words_df.count() // _WORDS_PER_TASK + 1, "word")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(bits, bit) = 1")
        .selectExpr(
            "shiftleft(word, 6) | bit AS key",
            "earlier + bit_count(shiftleft(bits, 63 - bit)) AS position",
        )
    )


def _bitmap_aggregates(key: str) -> tuple[Column, Column]:
    return expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"), expr(
        "count(*) AS rows"
    )
