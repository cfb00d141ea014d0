"""Star schema load orchestration and surrogate key resolution."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciranda.operators.concurrency import run_concurrently
from ciranda.operators.partitioning import rows_per_task, repartition_by_row_count
from ciranda.operators.relational import lookup, union_all
from ciranda.sources.extracts import Source, Tables, open_tables
from ciranda.sources.store import Store
from ciranda.sources.workspace import new_scratch_path
from ciranda.warehouse.calendar import CALENDAR, load_calendar
from ciranda.warehouse.dimensions import DIMENSIONS, STUDENT
from ciranda.warehouse.facts import FACTS, Fact

STAR_TABLES = (CALENDAR, *(table.name for table in (*DIMENSIONS, *FACTS)))


class UnresolvedKeyError(RuntimeError):
    """Raised when a loaded fact row references a key missing from its dimension. The load is not published."""


def load_and_publish_star(
    tables: Tables,
    star: Store,
    run_date: date,
    facts: Sequence[Fact] = FACTS,
    refresh: bool = False,
) -> Store:
    """Load the star schema and publish it."""
    populate_star(tables, star, run_date, facts, refresh)
    star.publish()
    return star


def populate_star(
    tables: Tables,
    star: Store,
    run_date: date,
    facts: Sequence[Fact] = FACTS,
    refresh: bool = False,
) -> None:
    """Load the given facts and their dimensions, and validate the referential integrity of the loaded rows.

    Dimensions are written and read back before any fact, so facts reference stable surrogate keys. With
    ``refresh``, existing rows are also updated from the source; for transactions, only the amount is updated.
    """
    run_concurrently(
        star.spark,
        [
            *_make_dimension_loaders(tables, star, run_date, facts, refresh),
            partial(load_calendar, star),
        ],
    )

    def load_and_validate(fact: Fact) -> None:
        loaded_df = fact.load(tables, star, run_date, refresh)
        first_unresolved_sql = "min(struct(dimensao, chave)) FILTER (WHERE unresolved)"
        unresolved, max_primary_key = (
            flag_unresolved_keys(loaded_df, fact, star)
            .selectExpr(first_unresolved_sql, "max(highest)")
            .first()
        )
        if unresolved:
            raise UnresolvedKeyError(
                f"{fact.name} names key {unresolved.chave}, which {unresolved.dimensao} lacks"
            )
        fact.note_loaded(star, loaded_df, max_primary_key, refresh)

    run_concurrently(star.spark, (partial(load_and_validate, fact) for fact in facts))


def get_or_build_star(
    spark: SparkSession, source: Source, run_date: date, *facts: Fact
) -> Tables:
    """Return the source if it already contains the given facts; otherwise build a temporary star schema from it.

    A temporary star schema is scanned once in full, so its facts are neither sorted nor partitioned by month.
    """
    tables = open_tables(spark, source, verify=True)
    if all(fact.name in tables for fact in facts):
        return tables
    star = Store(spark, new_scratch_path(spark))
    run_concurrently(spark, _make_dimension_loaders(tables, star, run_date, facts))
    unpartitioned_facts = (
        replace(fact, partition_by=None, sorted_files=False) for fact in facts
    )
    run_concurrently(
        spark,
        (partial(fact.load, tables, star, run_date) for fact in unpartitioned_facts),
    )
    return star


def _make_dimension_loaders(
    tables: Tables,
    star: Store,
    run_date: date,
    facts: Sequence[Fact],
    refresh: bool = False,
) -> list[Callable[[], None]]:
    dimensions = dict.fromkeys(
        dimension for fact in facts for dimension in fact.dimensions
    )
    return [
        partial(dimension.load, tables, star, run_date, refresh)
        for dimension in dimensions
    ]


def flag_unresolved_keys(df: DataFrame, fact: Fact, star: Tables) -> DataFrame:
    """Return each distinct (``dimensao``, ``chave``) pair referenced by the fact rows, with an ``unresolved`` flag.

    A key is unresolved if it is non-null and missing from its dimension. The rows are scanned once, and
    the same pass computes ``highest``, the maximum primary key among the rows that reference each key.
    """
    foreign_keys = [(CALENDAR, fact.date_key, "sk_tempo")]
    foreign_keys += [
        (dimension.name, dimension.surrogate_key, dimension.surrogate_key)
        for dimension in fact.dimensions
    ]
    # Aggregate before exploding: distinct dates and combinations of the other keys are each far fewer than the rows.
    date_column, *key_columns = (column for _, column, _ in foreign_keys)
    referenced_keys_df = (
        df.groupingSets([[date_column], key_columns], date_column, *key_columns)
        .agg(F.max(fact.primary_key).alias("highest"))
        .selectExpr(
            f"posexplode(array(bigint({date_column}), {', '.join(key_columns)})) AS (dimension, chave)",
            "highest",
        )
        .groupBy("dimension", "chave")
        .agg(F.max("highest").alias("highest"))
    )
    dimension_keys_df = union_all(
        star[name].selectExpr(
            f"{index} AS dimension", f"bigint({column}) AS chave", "true AS known"
        )
        for index, (name, _, column) in enumerate(foreign_keys)
    )
    dimension_names = ", ".join(repr(name) for name, _, _ in foreign_keys)
    return lookup(
        referenced_keys_df, dimension_keys_df, ["dimension", "chave"], "left"
    ).selectExpr(
        f"array({dimension_names})[dimension] AS dimensao",
        "chave",
        "chave IS NOT NULL AND known IS NULL AS unresolved",
        "highest",
    )


def with_natural_keys(star: Tables, fact: Fact) -> DataFrame:
    """Return the fact table with natural keys in place of surrogate keys, dropping its primary key and load timestamp.

    A student dimension above the per-task row limit is too large to broadcast, so the fact is repartitioned by row count.
    """
    df = star[fact.name].drop(fact.primary_key, "dt_carga")
    if STUDENT.surrogate_key in df.columns and star[
        STUDENT.name
    ].count() > rows_per_task(df.sparkSession):
        df = repartition_by_row_count(df, STUDENT.surrogate_key)
    surrogate_to_natural = {
        dimension.surrogate_key: dimension.natural_key for dimension in fact.dimensions
    }
    columns = [surrogate_to_natural.get(column, column) for column in df.columns]
    for dimension in fact.dimensions:
        keys_df = star[dimension.name].select(
            dimension.surrogate_key, dimension.natural_key
        )
        df = df.join(keys_df, dimension.surrogate_key, "left")
    return df.selectExpr(*columns)
