"""Insert-if-missing, upsert, update and SCD Type 2 merges, implemented as DataFrame transformations."""

from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lag, lead, struct

from ciranda.operators.components import connected_components
from ciranda.operators.numbering import with_surrogate_keys
from ciranda.operators.relational import lookup, top_n_per_group, union_all
from ciranda.sources.workspace import materialize

UniqueKeys = Sequence[Sequence[str]]

# Maps any subset of a table's rows to its next version.
Transform = Callable[[DataFrame], DataFrame]

# Maximum rows per multi-key conflict chain to process sequentially in one pass.
CHAINED_ROWS_PER_PASS = 100_000


def filter_new_rows(
    batch: DataFrame, existing: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``. Keys containing a null never match.

    Only the batch may be skewed; deduplicate ``existing`` first if it can contain a hot key.
    """
    if existing is None:
        return batch
    return lookup(batch, existing.select(*key), key, "left_anti").selectExpr(
        *batch.columns
    )


def rows_to_insert(
    batch: DataFrame,
    existing: DataFrame | None,
    unique_keys: UniqueKeys,
    order_col: str,
    nullable: Collection[str] = (),
) -> DataFrame:
    """Return the rows that a row-by-row insert would accept, skipping unique key conflicts.

    ``order_col`` uniquely identifies each row and defines the insert order. A row is skipped if it
    shares a unique key with an existing row or an earlier accepted row. Nullable key columns must be
    listed in ``nullable``; keys containing a null never conflict.
    """
    if len(unique_keys) > 1:
        if existing is not None:
            for key in unique_keys:
                batch = filter_new_rows(batch, existing.select(*key).distinct(), key)
        batch = materialize(batch)
        return filter_new_rows(
            batch, _find_batch_conflicts(batch, unique_keys, order_col), [order_col]
        )

    (key,) = unique_keys
    null_discriminators = [
        expr(f"if({column} IS NULL, {order_col}, NULL)")
        for column in key
        if column in nullable
    ]
    deduplicated = top_n_per_group(batch, [*key, *null_discriminators], [order_col])
    if existing is None:
        return deduplicated
    # Keys are now unique, so this join can reuse the deduplication shuffle without risk of skew.
    return deduplicated.join(existing.select(*key), list(key), "left_anti").selectExpr(
        *batch.columns
    )


def _find_batch_conflicts(
    batch: DataFrame, unique_keys: UniqueKeys, order_col: str
) -> DataFrame:
    """Return the IDs of rows to skip under multiple unique keys. A skipped row reserves none of its keys.

    Each pass accepts the rows that come first on all their keys and skips those that conflict with
    them, which resolves any group sharing a single value, regardless of size. The remaining rows
    form chains linked by alternating keys. Chains are processed in parallel, and sequentially within
    each chain. Chains that reach the per-pass limit are carried over to another pass.
    """
    pending = batch.select(
        order_col, *dict.fromkeys(column for key in unique_keys for column in key)
    )
    skipped = []
    while True:
        conflicting = materialize(
            _find_rows_with_predecessors(pending, unique_keys, order_col)
        )
        edges = conflicting.selectExpr(order_col, "explode(_rivals) AS _rival")
        rejected = filter_new_rows(
            edges, conflicting.selectExpr(f"{order_col} AS _rival"), ["_rival"]
        ).select(order_col)
        unresolved = materialize(
            filter_new_rows(conflicting.drop("_rivals"), rejected, [order_col])
        )
        skipped.append(rejected)
        if unresolved.isEmpty():
            return union_all(skipped)
        chains = _with_conflict_chain(unresolved, unique_keys, order_col)
        earliest = top_n_per_group(
            chains, ["_chain"], [order_col], CHAINED_ROWS_PER_PASS, rank="_turn"
        )
        earliest = materialize(_resolve_chains_sequentially(earliest, unique_keys))
        skipped.append(earliest.filter("_skipped").select(order_col))
        unfinished = earliest.filter(f"_turn = {CHAINED_ROWS_PER_PASS}")
        if unfinished.isEmpty():
            return union_all(skipped)
        pending = filter_new_rows(
            chains.join(unfinished, "_chain", "left_semi").drop("_chain"),
            skipped[-1],
            [order_col],
        )


def _with_conflict_chain(
    df: DataFrame, unique_keys: UniqueKeys, order_col: str
) -> DataFrame:
    """Add ``_chain``, the connected component ID of rows linked by shared keys."""
    edges = _find_rows_with_predecessors(df, unique_keys, order_col).selectExpr(
        f"bigint({order_col})", "explode(_rivals) AS rival"
    )
    components = connected_components(
        edges.withColumn("rival", col("rival").cast("long"))
    ).toDF(order_col, "_chain")
    return df.join(components, order_col, "left").withColumn(
        "_chain", coalesce("_chain", order_col)
    )


def _resolve_chains_sequentially(
    chains: DataFrame, unique_keys: UniqueKeys
) -> DataFrame:
    """Add ``_skipped`` by simulating inserts for each size-limited ``_chain`` in 1-based ``_turn`` order."""

    def flag_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            skipped = []
            for row in batch.to_pylist():
                if row["_turn"] == 1:
                    seen_keys.clear()
                row_keys = {
                    (index, *(row[column] for column in key))
                    for index, key in enumerate(unique_keys)
                }
                skipped.append(not seen_keys.isdisjoint(row_keys))
                if not skipped[-1]:
                    seen_keys.update(
                        row_key for row_key in row_keys if None not in row_key
                    )
            yield batch.append_column("_skipped", pa.array(skipped, pa.bool_()))

    ordered = chains.repartition("_chain").sortWithinPartitions("_chain", "_turn")
    return ordered.mapInArrow(
        flag_conflicts, f"{ordered.schema.toDDL()}, _skipped boolean"
    )


def _find_rows_with_predecessors(
    df: DataFrame, unique_keys: UniqueKeys, order_col: str
) -> DataFrame:
    """Return rows that share a key with an earlier row; ``_rivals`` lists the first row ID for each such key."""
    joined, predecessor_exprs = df, []
    for index, key in enumerate(unique_keys):
        key_stats = df.groupBy(*key).agg(
            F.min(order_col).alias(f"_first{index}"), count("*").alias("_holders")
        )
        joined = lookup(
            joined, key_stats.filter("_holders > 1").drop("_holders"), key, "left"
        )
        predecessor_exprs.append(f"nullif(_first{index}, {order_col})")
    predecessors_sql = ", ".join(predecessor_exprs)
    return joined.filter(f"coalesce({predecessors_sql}) IS NOT NULL").selectExpr(
        *df.columns, f"array_compact(array({predecessors_sql})) AS _rivals"
    )


def update_rows(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows with the columns of ``changes``, including nulls. ``changes`` must be unique on ``key``."""
    update_cols = [column for column in changes.columns if column != key]
    updates = changes.select(key, struct(*update_cols).alias("_new"))
    return existing.join(updates, key, "left").selectExpr(
        *(
            f"if(_new IS NULL, {c}, _new.{c}) AS {c}" if c in update_cols else c
            for c in existing.columns
        )
    )


def upsert(
    existing: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    refreshed: Sequence[str],
) -> DataFrame:
    """Insert rows with new keys and update only the ``refreshed`` columns for existing keys.

    ``batch`` must have the same columns as ``existing`` and be unique on ``key``.
    """
    if existing is None:
        return batch
    value_cols = [column for column in existing.columns if column not in key]
    old = existing.select(*key, struct(*value_cols).alias("_old"))
    new = batch.select(*key, struct(*value_cols).alias("_new"))

    def build_merge_expr(column: str) -> str:
        preferred, fallback = (
            ("_new", "_old") if column in refreshed else ("_old", "_new")
        )
        return f"if({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    return old.join(new, list(key), "full").selectExpr(
        *(c if c in key else build_merge_expr(c) for c in existing.columns)
    )


def merge_history(
    history: DataFrame, changes: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Merge dated changes into an SCD Type 2 table with ``dt_inicio``, ``dt_fim`` and ``fl_atual``.

    ``changes`` contains the key, ``dt_inicio`` and the tracked columns, with at most one row per key
    and day, so each window partition is bounded by the number of days. A change that differs from the
    previous value closes the current version and opens one that inherits the untracked columns.
    Changes on or before the current version's start date are ignored, making the merge idempotent.
    """
    tracked_cols = [
        column for column in changes.columns if column not in (key, "dt_inicio")
    ]
    tracked_values = struct(*tracked_cols)
    window = Window.partitionBy(key).orderBy("dt_inicio")
    current = history.filter("fl_atual").withColumns(
        {"_held": tracked_values, "_since": col("dt_inicio")}
    )
    new_versions = (
        changes.join(current.drop(surrogate_key, "dt_inicio", *tracked_cols), key)
        .filter("dt_inicio > _since")
        .withColumn("_before", coalesce(lag(tracked_values).over(window), "_held"))
        .filter(~tracked_values.eqNullSafe(col("_before")))
        .withColumn("dt_fim", lead("dt_inicio").over(window))
        .withColumn("fl_atual", isnull("dt_fim"))
        .drop("_held", "_since", "_before")
    )
    new_versions = with_surrogate_keys(
        new_versions, surrogate_key, ["dt_inicio", key], history
    )
    end_dates = new_versions.groupBy(key).agg(F.min("dt_inicio").alias("_end"))
    existing_versions = history.join(end_dates, key, "left").withColumns(
        {
            "dt_fim": expr("if(fl_atual, _end, dt_fim)"),
            "fl_atual": expr("fl_atual AND _end IS NULL"),
        }
    )
    return existing_versions.select(*history.columns).unionByName(new_versions)
