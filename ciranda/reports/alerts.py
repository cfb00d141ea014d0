"""Reports on risk alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ciranda.functions.dates import age_on
from ciranda.settings import RUN_DATE
from ciranda.sources.extracts import Source, open_tables
from ciranda.sources.views import (
    get_active_enrolments,
    alert_severity,
    get_open_alerts,
    select_parent_columns,
)


def severe_open_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return unresolved alerts with a high or critical risk level, newest first."""
    tables = open_tables(spark, source)
    return (
        get_open_alerts(tables)
        .filter("nivel_risco IN ('Alto', 'Critico')")
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .select(
            "pk_alerta",
            "nome_aluno",
            "tipo_alerta",
            "nivel_risco",
            "descricao_alerta",
            "data_alerta",
            "status_alerta",
        )
        .orderBy(desc("data_alerta"), "pk_alerta")
    )


def alert_worklist(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return enrolled students' unresolved alerts with class and assignee, most severe first, then oldest first."""
    tables = open_tables(spark, source)
    enrolments = get_active_enrolments(tables).join(
        select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma"
    )
    return (
        get_open_alerts(tables)
        .join(
            select_parent_columns(tables, "tb_aluno", "nome_aluno", "data_nascimento"),
            "fk_aluno",
        )
        .join(
            select_parent_columns(
                tables, "tb_funcionario", "nome_funcionario", "nome_cargo"
            ),
            "fk_funcionario",
        )
        .join(enrolments.select("fk_aluno", "pk_matricula", "nome_turma"), "fk_aluno")
        .select(
            "pk_alerta",
            "pk_matricula",
            "data_alerta",
            "tipo_alerta",
            "nivel_risco",
            alert_severity().alias("gravidade"),
            "nome_aluno",
            age_on("data_nascimento", run_date).alias("idade_aluno"),
            "nome_turma",
            col("nome_funcionario").alias("responsavel_alerta"),
            "nome_cargo",
            "descricao_alerta",
            "status_alerta",
        )
        .orderBy(desc("gravidade"), "data_alerta", "pk_alerta", "pk_matricula")
    )
