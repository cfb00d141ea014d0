"""Reports on classes, centres and their enrolments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ciranda.enrolment.occupancy import centre_counts, class_counts
from ciranda.functions.dates import age_on
from ciranda.functions.numbers import percentage
from ciranda.settings import RUN_DATE, TEACHER_ROLE
from ciranda.sources.extracts import Source, open_tables
from ciranda.sources.views import (
    get_active_enrolments,
    get_active_staff,
    select_parent_columns,
)

_CLASS_COLUMNS = (
    "nome_turma",
    "turno",
    "faixa_etaria_inicio",
    "faixa_etaria_fim",
    "capacidade_max",
)


def active_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return active classes with their shift, age band and capacity."""
    return (
        open_tables(spark, source)["tb_turma"]
        .filter("status_turma = 'ativa'")
        .select("pk_turma", *_CLASS_COLUMNS)
    )


def class_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count active enrolments, available seats (negative if over capacity) and waitlisted children per class."""
    return class_counts(open_tables(spark, source), *_CLASS_COLUMNS).selectExpr(
        "fk_turma AS pk_turma",
        *_CLASS_COLUMNS,
        "enrolled AS alunos_matriculados",
        "capacidade_max - enrolled AS vagas_disponiveis",
        "waiting AS alunos_em_espera",
    )


def centre_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Count active enrolments, active staff and their total per centre, to monitor the headcount limit."""
    return centre_counts(open_tables(spark, source)).selectExpr(
        "id_unidade",
        "enrolled AS total_alunos_ativos",
        "staff AS total_funcionarios_ativos",
        "enrolled + staff AS total_pessoas",
    )


def network_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with network-wide counts of active enrolments, active staff and their total."""
    tables = open_tables(spark, source)
    people = (
        get_active_enrolments(tables)
        .selectExpr("true AS student")
        .union(get_active_staff(tables).selectExpr("false"))
    )
    return people.selectExpr(
        "count_if(student) AS total_alunos_ativos",
        "count_if(NOT student) AS total_funcionarios_ativos",
        "count(*) AS total_pessoas",
    )


def class_roster(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE, class_id: int = 3
) -> DataFrame:
    """Return the active enrolments in the given class, with each student's age."""
    tables = open_tables(spark, source)
    return (
        get_active_enrolments(tables)
        .filter(col("fk_turma") == class_id)
        .join(
            select_parent_columns(
                tables,
                "tb_aluno",
                "nome_aluno",
                age_on("data_nascimento", run_date).alias("idade"),
            ),
            "fk_aluno",
        )
        .select(
            "pk_matricula",
            "nome_aluno",
            "idade",
            "data_matricula",
            "situacao_matricula",
        )
    )


def student_teachers(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each active enrolment to its class's staff assignments; ``professor`` is null for non-teachers."""
    tables = open_tables(spark, source)
    teachers = tables["tb_funcionario"].filter(col("nome_cargo") == TEACHER_ROLE)
    teachers = teachers.selectExpr(
        "pk_funcionario AS fk_funcionario", "nome_funcionario AS professor"
    )
    assignments = (
        tables["tb_professor_turma"]
        .join(teachers, "fk_funcionario", "left")
        .select("fk_turma", "professor")
    )
    return (
        get_active_enrolments(tables)
        .join(
            select_parent_columns(tables, "tb_turma", "nome_turma", "turno"), "fk_turma"
        )
        .join(
            select_parent_columns(
                tables,
                "tb_aluno",
                "nome_aluno",
                age_on("data_nascimento", run_date).alias("idade"),
            ),
            "fk_aluno",
        )
        .join(assignments, "fk_turma", "left")
        .select(
            "pk_matricula", "nome_aluno", "nome_turma", "turno", "idade", "professor"
        )
        .orderBy("nome_turma", "nome_aluno", "pk_matricula")
    )


def enrolments_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrolments by class and status."""
    tables = open_tables(spark, source)
    return (
        tables["tb_matricula"]
        .groupBy("fk_turma", "situacao_matricula")
        .agg(count("*").alias("qtd_alunos"))
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
        .selectExpr(
            "fk_turma AS pk_turma", "nome_turma", "situacao_matricula", "qtd_alunos"
        )
        .orderBy("nome_turma", "situacao_matricula", "pk_turma")
    )


def students_in_large_classes(
    spark: SparkSession, source: Source, *, min_seats: int = 60
) -> DataFrame:
    """Return enrolments of any status in classes with a capacity of at least ``min_seats``."""
    tables = open_tables(spark, source)
    large_classes = select_parent_columns(
        tables, "tb_turma", "nome_turma", "capacidade_max"
    ).filter(col("capacidade_max") >= min_seats)
    return (
        tables["tb_matricula"]
        .join(large_classes, "fk_turma")
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .select("pk_matricula", "nome_aluno", "nome_turma", "capacidade_max")
    )


def race_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of active students by race within each class."""
    tables = open_tables(spark, source)
    students = select_parent_columns(
        tables, "tb_aluno", "raca_cor", "situacao_aluno"
    ).filter("situacao_aluno = 'ativo'")
    return (
        get_active_enrolments(tables)
        .join(students, "fk_aluno")
        .groupBy("fk_turma", "raca_cor")
        .agg(count("*").alias("qtd"))
        .withColumn("class_size", F.sum("qtd").over(Window.partitionBy("fk_turma")))
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
        .withColumn("pct_na_turma", percentage("qtd", "class_size"))
        .selectExpr(
            "fk_turma AS pk_turma", "nome_turma", "raca_cor", "qtd", "pct_na_turma"
        )
        .orderBy("nome_turma", desc("qtd"), "pk_turma", "raca_cor")
    )
