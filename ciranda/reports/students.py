"""Reports on students, their guardians and their relatives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    explode_outer,
    expr,
    lit,
)

from ciranda.functions.dates import age_on
from ciranda.functions.identifiers import primary_phones, student_code
from ciranda.functions.numbers import percentage
from ciranda.operators.numbering import with_rank
from ciranda.reports.attendance import count_monthly_sessions
from ciranda.settings import REPORT_MONTH, RUN_DATE
from ciranda.sources.extracts import Source, Tables, open_tables
from ciranda.sources.views import get_active_enrolments, select_parent_columns


def student_directory(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all students with their formatted code and age as of ``run_date``."""
    return open_tables(spark, source)["tb_aluno"].select(
        "pk_aluno",
        student_code("pk_aluno").alias("codigo_aluno"),
        "nome_aluno",
        "nis_aluno",
        "cpf_aluno",
        "sexo",
        "data_nascimento",
        age_on("data_nascimento", run_date).alias("idade"),
        "raca_cor",
        "situacao_aluno",
    )


def students_by_sex(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    sex: str = "Feminino"
) -> DataFrame:
    """Return active students of the given sex, with birth date, age and race."""
    return (
        student_directory(spark, source, run_date=run_date)
        .filter("situacao_aluno = 'ativo'")
        .filter(col("sexo") == sex)
        .select("pk_aluno", "nome_aluno", "data_nascimento", "idade", "raca_cor")
    )


def students_by_age(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all students from youngest to oldest; students with the same birth date share a rank."""
    students = student_directory(spark, source, run_date=run_date).select(
        "pk_aluno", "nome_aluno", "data_nascimento", "idade", "situacao_aluno"
    )
    ranked = with_rank(
        students, "posicao", by=["data_nascimento"], descending=["data_nascimento"]
    )
    return ranked.orderBy("posicao", "pk_aluno")


def student_guardians(spark: SparkSession, source: Source) -> DataFrame:
    """Return student-guardian relationships, one row per primary phone, or one with a null phone if there is none."""
    tables = open_tables(spark, source)
    return (
        _join_guardian_links(tables)
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .selectExpr(
            "pk_vinculo",
            "nome_aluno",
            "nome_responsavel",
            "parentesco",
            "responsavel_legal",
            "explode_outer(telefones) AS telefone_responsavel",
        )
        .orderBy("nome_aluno", "pk_vinculo")
    )


def multi_student_guardians(spark: SparkSession, source: Source) -> DataFrame:
    """Return guardians linked to more than one student, with their student count."""
    tables = open_tables(spark, source)
    return (
        tables["tb_aluno_responsavel"]
        .groupBy("fk_responsavel")
        .agg(count_distinct("fk_aluno").alias("qtd_alunos_vinculados"))
        .filter("qtd_alunos_vinculados > 1")
        .join(
            select_parent_columns(tables, "tb_responsavel", "nome_responsavel"),
            "fk_responsavel",
        )
        .selectExpr(
            "fk_responsavel AS pk_responsavel",
            "nome_responsavel",
            "qtd_alunos_vinculados",
        )
    )


def family_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of related students with their names and relationship type."""
    tables = open_tables(spark, source)
    student_names = select_parent_columns(tables, "tb_aluno", "nome_aluno")
    return (
        tables["tb_vinculo_familiar"]
        .join(student_names.toDF("fk_aluno", "aluno_1"), "fk_aluno")
        .join(student_names.toDF("fk_aluno_2", "aluno_2"), "fk_aluno_2")
        .select("pk_vinculo", "aluno_1", "aluno_2", "tipo_vinculo")
    )


def student_profile(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    month: str = REPORT_MONTH
) -> DataFrame:
    """Return active enrolments enriched with student, class, legal guardian and monthly attendance details.

    Each enrolment has one row per legal guardian and primary phone. Enrolments with no legal guardian are excluded.
    """
    tables = open_tables(spark, source)
    session_counts = count_monthly_sessions(tables, month)
    formatted_rate = concat(
        percentage("presencas", "total_aulas").cast("string"), lit("%")
    )
    legal_guardians = _join_guardian_links(tables).filter("responsavel_legal")
    return (
        get_active_enrolments(tables)
        .join(
            session_counts.withColumnRenamed("fk_matricula", "pk_matricula"),
            "pk_matricula",
            "left",
        )
        .join(
            select_parent_columns(
                tables, "tb_aluno", "nome_aluno", "data_nascimento", "sexo", "raca_cor"
            ),
            "fk_aluno",
        )
        .join(
            select_parent_columns(tables, "tb_turma", "nome_turma", "turno"), "fk_turma"
        )
        .join(legal_guardians, "fk_aluno")
        .withColumn("telefone", explode_outer("telefones"))
        .select(
            "pk_matricula",
            student_code("fk_aluno").alias("codigo_aluno"),
            "nome_aluno",
            age_on("data_nascimento", run_date).alias("idade"),
            "sexo",
            "raca_cor",
            "nome_turma",
            "turno",
            "nome_responsavel",
            "parentesco",
            expr("coalesce(telefone, 'Nao informado') AS telefone_responsavel"),
            coalesce(formatted_rate, lit("Sem registros")).alias("taxa_presenca_marco"),
        )
        .orderBy("nome_turma", "nome_aluno", "pk_matricula", "nome_responsavel")
    )


def _join_guardian_links(tables: Tables) -> DataFrame:
    guardians = select_parent_columns(
        tables,
        "tb_responsavel",
        "nome_responsavel",
        primary_phones("contatos").alias("telefones"),
    )
    links = tables["tb_aluno_responsavel"].select(
        "pk_vinculo", "fk_aluno", "fk_responsavel", "parentesco", "responsavel_legal"
    )
    return links.join(guardians, "fk_responsavel")
