"""Reports on staff, payroll and class assignments."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    sort_array,
    struct,
    transform,
)

from ciranda.functions.numbers import safe_divide, total_or_zero
from ciranda.operators.numbering import with_rank
from ciranda.operators.relational import lookup
from ciranda.settings import REPORT_MONTH
from ciranda.sources.extracts import Source, open_tables
from ciranda.sources.views import get_active_staff, select_parent_columns


def staff_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return all staff with their role, contract type, salary and status."""
    return open_tables(spark, source)["tb_funcionario"].select(
        "pk_funcionario",
        "nome_funcionario",
        "nome_cargo",
        "tipo_vinculo",
        "salario",
        "status_funcionario",
    )


def staff_above_salary(
    spark: SparkSession,
    source: Source,
    *,
    contract: str = "CLT",
    floor: Decimal = Decimal("3000.00")
) -> DataFrame:
    """Return active staff with the given contract type and a salary above ``floor``."""
    return (
        get_active_staff(open_tables(spark, source))
        .filter((col("tipo_vinculo") == contract) & (col("salario") > floor))
        .select(
            "pk_funcionario",
            "nome_funcionario",
            "salario",
            "carga_horaria_semanal",
            "data_admissao",
        )
    )


def staff_by_salary(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all staff by salary descending, then by name; ties on both share a rank."""
    staff = open_tables(spark, source)["tb_funcionario"].select(
        "pk_funcionario",
        "nome_funcionario",
        "nome_cargo",
        "salario",
        "tipo_vinculo",
        "data_admissao",
    )
    ranked = with_rank(
        staff, "posicao", by=["salario", "nome_funcionario"], descending=["salario"]
    )
    return ranked.orderBy("posicao", "pk_funcionario")


def staff_above_role_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff whose salary exceeds the unrounded mean for their role."""
    staff = open_tables(spark, source)["tb_funcionario"]
    role_totals = staff.groupBy("nome_cargo").agg(
        F.sum("salario").alias("payroll"), count("*").alias("members")
    )
    return (
        lookup(staff, role_totals, "nome_cargo")
        .filter("salario * members > payroll")
        .withColumn("media_salario_cargo", safe_divide("payroll", "members", 16, 6))
        .select(
            "pk_funcionario",
            "nome_funcionario",
            "nome_cargo",
            "salario",
            "media_salario_cargo",
        )
        .orderBy("nome_cargo", desc("salario"), "pk_funcionario")
    )


def staff_paid_in_month(
    spark: SparkSession, source: Source, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return staff with a completed payment for the given reference month."""
    tables = open_tables(spark, source)
    payments = (
        tables["tb_pagamento_funcionario"]
        .filter(col("mes_referencia") == month)
        .filter("situacao = 'pago'")
    )
    return (
        tables["tb_funcionario"]
        .join(
            payments.selectExpr("fk_funcionario AS pk_funcionario").distinct(),
            "pk_funcionario",
            "left_semi",
        )
        .select("pk_funcionario", "nome_funcionario", "salario", "tipo_vinculo")
    )


def staff_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active staff member's salary divided by weekly hours, and their total payments of any status."""
    tables = open_tables(spark, source)
    payments = tables["tb_pagamento_funcionario"].withColumnRenamed(
        "fk_funcionario", "pk_funcionario"
    )
    return (
        get_active_staff(tables)
        .join(
            payments.groupBy("pk_funcionario").agg(F.sum("valor").alias("paid")),
            "pk_funcionario",
            "left",
        )
        .select(
            "pk_funcionario",
            "nome_funcionario",
            "nome_cargo",
            "salario",
            "carga_horaria_semanal",
            safe_divide("salario", "carga_horaria_semanal", 12, 2).alias("custo_hora"),
            total_or_zero("paid").alias("total_pago_historico"),
        )
        .orderBy(desc("salario"), "pk_funcionario")
    )


def teacher_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staff member assigned to classes, with the sorted class names as a comma-separated string.

    Duplicate names are counted before collecting, so a group's aggregation buffer is bounded by its output row.
    """

    def repeat_class_name(name_count: Column) -> Column:
        return array_repeat(name_count["nome_turma"], name_count["count"].cast("int"))

    tables = open_tables(spark, source)
    name_counts = sort_array(collect_list(struct("nome_turma", "count")))
    return (
        tables["tb_professor_turma"]
        .select("fk_funcionario", "fk_turma")
        .distinct()
        .join(
            select_parent_columns(
                tables, "tb_funcionario", "nome_funcionario", "nome_cargo"
            ),
            "fk_funcionario",
        )
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
        .groupBy("fk_funcionario", "nome_funcionario", "nome_cargo", "nome_turma")
        .count()
        .groupBy(
            col("fk_funcionario").alias("pk_funcionario"),
            "nome_funcionario",
            "nome_cargo",
        )
        .agg(
            array_join(flatten(transform(name_counts, repeat_class_name)), ", ").alias(
                "turmas"
            )
        )
    )
