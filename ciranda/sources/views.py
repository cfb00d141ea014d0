"""Column projections, filters and aggregations of the operational tables, shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from ciranda.operators.partitioning import (
    repartition_if_needed,
    repartition_by_row_count,
)
from ciranda.operators.relational import union_all
from ciranda.sources.catalog import RISK_LEVELS, TABLES
from ciranda.sources.extracts import Tables


def select_parent_columns(
    tables: Tables, table_name: str, *columns: Column | str
) -> DataFrame:
    """Select columns from a parent table, aliasing its key ``pk_x`` as ``fk_x`` for joins with child tables."""
    primary_key = TABLES[table_name].key
    return tables[table_name].select(
        expr(f"{primary_key} AS {primary_key.replace('pk_', 'fk_')}"), *columns
    )


def get_stacked_extract(tables: Tables, extract_name: str) -> DataFrame:
    """Return a stacked extract if present, otherwise rebuild it as the union of its stored tables."""
    table_names = [
        table.name for table in TABLES.values() if table.stacked_in == extract_name
    ]
    return (
        tables[extract_name]
        if extract_name in tables
        else union_all(tables[name] for name in table_names)
    )


def get_active_enrolments(tables: Tables) -> DataFrame:
    return tables["tb_matricula"].filter("situacao_matricula = 'ativa'")


def get_active_staff(tables: Tables) -> DataFrame:
    return tables["tb_funcionario"].filter("status_funcionario = 'ativo'")


def get_waiting_entries(tables: Tables) -> DataFrame:
    return tables["tb_lista_espera"].filter("status_espera = 'aguardando'")


def get_open_alerts(tables: Tables) -> DataFrame:
    return tables["tb_alerta"].filter("status_alerta <> 'Resolvido'")


def alert_severity() -> Column:
    """Return the 1-based position of an alert's level in ``RISK_LEVELS``, or 0 for an unknown label."""
    return array_position(lit(list(RISK_LEVELS)), col("nivel_risco")).cast("int")


def to_transactions(spending_df: DataFrame) -> DataFrame:
    """Filter spending to expenses and payroll, with the transaction type in ``tipo_movimento``.

    Invoices are excluded because they are not cash movements.
    """
    type_expr = "if(origem = 'tb_gasto', 'gasto', 'pagamento') AS tipo_movimento"
    return spending_df.filter(
        "origem IN ('tb_gasto', 'tb_pagamento_funcionario')"
    ).selectExpr("*", type_expr)


def get_transactions(tables: Tables) -> DataFrame:
    """Return all expense and payroll transactions."""
    return to_transactions(get_stacked_extract(tables, "tb_despesa"))


def deduplicate_attendance(
    attendance_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``pk_frequencia`` and the given columns, dropping duplicates caused by redelivery.

    Duplicates are exact, so a distinct over just the required columns removes them. A large table is
    repartitioned by enrolment if that column is selected, so downstream aggregations and joins reuse the shuffle.
    If a single enrolment has too many rows for one task, it is repartitioned by primary key to avoid skew.
    """
    records_df = attendance_df.select("pk_frequencia", *columns)
    if "fk_matricula" not in records_df.columns:
        return repartition_by_row_count(records_df, "pk_frequencia").distinct()
    return repartition_by_row_count(
        records_df, "fk_matricula", otherwise="pk_frequencia"
    ).distinct()


def count_sessions(attendance_df: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Deduplicate attendance and compute ``total_aulas`` and ``presencas``, grouped by ``group_keys``.

    Attendance is by far the largest table, so jobs use this to pre-aggregate it before any join.
    """
    deduplicated_df = deduplicate_attendance(attendance_df, "presente", *group_keys)
    return deduplicated_df.groupBy(*deduplicated_df.columns[2:]).agg(
        expr("count(*) AS total_aulas"), expr("count_if(presente) AS presencas")
    )


def sum_session_counts(df: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Roll up session counts to the grain of ``group_keys``."""
    return df.groupBy(*group_keys).agg(
        expr("sum(total_aulas) AS total_aulas"), expr("sum(presencas) AS presencas")
    )


def repartition_session_counts(
    df: DataFrame, num_partitions: int, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Repartition per-enrolment session counts by ``keys`` so that summing them needs no further shuffle.

    Only ``keys``, ``extra_keys`` and the counts are kept. To limit skew, the counts are salted with a hash of the
    enrolment and pre-aggregated. Each partition key then contributes at most ``num_partitions`` rows for each value
    of ``extra_keys``, regardless of how many enrolments it has.
    """
    if num_partitions > 1:
        salted_df = df.withColumn(
            "slice", expr(f"pmod(xxhash64(fk_matricula), {num_partitions})")
        )
        df = sum_session_counts(
            repartition_if_needed(salted_df, num_partitions, *keys, "slice"),
            *keys,
            "slice",
            *extra_keys,
        )
    return repartition_if_needed(
        df.select(*keys, *extra_keys, "total_aulas", "presencas"), num_partitions, *keys
    )


def session_month() -> Column:
    """Truncate the session date to its month, as ``mes``. A date is cheaper to shuffle and group by than a label."""
    return expr("trunc(data_aula, 'month') AS mes")
