"""Reports on attendance and absences."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from ciranda.functions.dates import in_month, month_label
from ciranda.functions.numbers import percentage
from ciranda.operators.concurrency import materialize_concurrently
from ciranda.operators.relational import lookup
from ciranda.settings import REPORT_MONTH, RISK_THRESHOLD
from ciranda.sources.extracts import Source, Tables, open_tables
from ciranda.sources.views import (
    get_active_enrolments,
    sum_session_counts,
    count_sessions,
    deduplicate_attendance,
    select_parent_columns,
    session_month,
)

# Table names under which ``with_shared_attendance`` registers its materialized DataFrames.
_SHARED_ABSENCES = "shared_absences"
_SHARED_SESSIONS = "shared_sessions_of_{month}"


def attendance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every attendance record with its student and class, sorted by student and date."""
    tables = open_tables(spark, source)
    enrolments = (
        select_parent_columns(tables, "tb_matricula", "fk_aluno", "fk_turma")
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
    )
    return (
        deduplicate_attendance(
            tables["tb_frequencia"],
            "fk_matricula",
            "data_aula",
            "presente",
            "motivo_falta",
        )
        .join(enrolments, "fk_matricula")
        .withColumn("situacao", expr("if(presente, 'Presente', 'Ausente')"))
        .select(
            "pk_frequencia",
            "nome_aluno",
            "nome_turma",
            "data_aula",
            "situacao",
            "motivo_falta",
        )
        .orderBy("nome_aluno", "data_aula", "pk_frequencia")
    )


def justified_absences(
    spark: SparkSession, source: Source, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the absences in ``month`` that have a recorded reason."""
    tables = open_tables(spark, source)
    justified = (
        _get_absences(tables)
        .filter(in_month("data_aula", month))
        .filter("motivo_falta IS NOT NULL")
    )
    return (
        deduplicate_attendance(
            justified, "fk_matricula", "data_aula", "presente", "motivo_falta"
        )
        .join(select_parent_columns(tables, "tb_matricula", "fk_aluno"), "fk_matricula")
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .select("pk_frequencia", "nome_aluno", "data_aula", "presente", "motivo_falta")
    )


def attendance_rate(
    spark: SparkSession,
    source: Source,
    *,
    month: str = REPORT_MONTH,
    threshold: int = RISK_THRESHOLD,
) -> DataFrame:
    """Return each student's attendance rate in ``month``, lowest first, flagging dropout risk below ``threshold``."""
    tables = open_tables(spark, source)
    session_counts = count_monthly_sessions(tables, month)
    rate = percentage("presencas", "total_aulas")
    return (
        sum_session_counts(
            session_counts.join(
                select_parent_columns(tables, "tb_matricula", "fk_aluno"),
                "fk_matricula",
            ),
            "fk_aluno",
        )
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .select(
            col("fk_aluno").alias("pk_aluno"),
            "nome_aluno",
            "total_aulas",
            "presencas",
            expr("total_aulas - presencas AS ausencias"),
            rate.alias("taxa_presenca_pct"),
            when(rate < threshold, "RISCO DE EVASAO")
            .otherwise("Regular")
            .alias("situacao_frequencia"),
        )
        .orderBy("taxa_presenca_pct", "pk_aluno")
    )


def attendance_ranking(
    spark: SparkSession, source: Source, *, month: str = REPORT_MONTH
) -> DataFrame:
    """Rank the active enrolments in each class by attendance rate in ``month``; ties share a rank.

    Ranks are computed from a per-class histogram of at most 1,001 distinct rates, so even a
    network-wide class is never sorted in a single task.
    """
    tables = open_tables(spark, source)
    enrolment_rates = (
        count_monthly_sessions(tables, month)
        .withColumnRenamed("fk_matricula", "pk_matricula")
        .join(get_active_enrolments(tables), "pk_matricula")
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .withColumn("taxa_pct", percentage("presencas", "total_aulas"))
    )
    cumulative_count = F.sum("ties").over(
        Window.partitionBy("fk_turma").orderBy(desc("taxa_pct"))
    )
    ranks = (
        enrolment_rates.groupBy("fk_turma", "taxa_pct")
        .agg(count("*").alias("ties"))
        .withColumn("ranking_turma", (cumulative_count - col("ties") + 1).cast("int"))
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
    )
    return (
        lookup(enrolment_rates, ranks, ["fk_turma", "taxa_pct"])
        .selectExpr(
            "pk_matricula",
            "fk_turma AS pk_turma",
            "nome_turma",
            "nome_aluno",
            "total_aulas",
            "presencas",
            "taxa_pct",
            "ranking_turma",
        )
        .orderBy("nome_turma", desc("taxa_pct"), "pk_matricula")
    )


def students_with_absence(spark: SparkSession, source: Source) -> DataFrame:
    """Return students with at least one absence."""
    tables = open_tables(spark, source)
    absent_student_ids = (
        _get_absences(tables)
        .select("fk_matricula")
        .distinct()
        .join(select_parent_columns(tables, "tb_matricula", "fk_aluno"), "fk_matricula")
        .selectExpr("fk_aluno AS pk_aluno")
        .distinct()
    )
    return (
        tables["tb_aluno"]
        .join(absent_student_ids, "pk_aluno", "left_semi")
        .select("pk_aluno", "nome_aluno", "situacao_aluno")
    )


def absence_outliers(
    spark: SparkSession, source: Source, *, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` student-months whose absence count is at or above the monthly mean.

    Rows are sorted by month, then by absences descending. The mean includes only students absent in that month.
    """
    tables = open_tables(spark, source)
    student_months = (
        deduplicate_attendance(_get_absences(tables), "fk_matricula", session_month())
        .groupBy("fk_matricula", "mes")
        .count()
        .join(select_parent_columns(tables, "tb_matricula", "fk_aluno"), "fk_matricula")
        .groupBy("fk_aluno", "mes")
        .agg(F.sum("count").alias("total_faltas_no_mes"))
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
    )
    monthly_totals = student_months.groupBy("mes").agg(
        count("*").alias("students"), F.sum("total_faltas_no_mes").alias("absences")
    )
    return (
        lookup(student_months, monthly_totals, "mes")
        .filter("cast(total_faltas_no_mes AS decimal(18,0)) * students >= absences")
        .withColumn("mes_referencia", month_label("mes"))
        .selectExpr(
            "fk_aluno AS pk_aluno",
            "nome_aluno",
            "mes_referencia",
            "total_faltas_no_mes",
        )
        .orderBy("mes_referencia", desc("total_faltas_no_mes"), "pk_aluno")
        .limit(limit)
    )


def absences_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active enrolment with the student's total absences across all their enrolments in that class."""
    tables = open_tables(spark, source)
    absence_counts = (
        deduplicate_attendance(_get_absences(tables), "fk_matricula")
        .groupBy("fk_matricula")
        .count()
        .join(
            select_parent_columns(tables, "tb_matricula", "fk_aluno", "fk_turma"),
            "fk_matricula",
        )
        .groupBy("fk_aluno", "fk_turma")
        .agg(F.sum("count").alias("absences"))
    )
    return (
        lookup(
            get_active_enrolments(tables),
            absence_counts,
            ["fk_aluno", "fk_turma"],
            "left",
        )
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
        .join(select_parent_columns(tables, "tb_turma", "nome_turma"), "fk_turma")
        .selectExpr(
            "pk_matricula",
            "nome_turma",
            "nome_aluno",
            "coalesce(absences, 0) AS total_faltas",
        )
        .orderBy("nome_turma", desc("total_faltas"), "pk_matricula")
    )


def with_shared_attendance(tables: Tables, month: str) -> Tables:
    """Return ``tables`` plus the absences and the month's session counts, materialized for reuse across reports.

    Redelivered absences are retained because each report deduplicates on only the columns it uses.
    """
    absences = _get_absences(tables).select(
        "pk_frequencia", "fk_matricula", "data_aula", "presente", "motivo_falta"
    )
    absences, session_counts = materialize_concurrently(
        absences, count_monthly_sessions(tables, month)
    )
    return ChainMap(
        {
            _SHARED_ABSENCES: absences,
            _SHARED_SESSIONS.format(month=month): session_counts,
        },
        tables,
    )


def count_monthly_sessions(tables: Tables, month: str) -> DataFrame:
    """Count total (``total_aulas``) and attended (``presencas``) sessions per enrolment in ``month``."""
    if (cache_key := _SHARED_SESSIONS.format(month=month)) in tables:
        return tables[cache_key]
    return count_sessions(
        tables["tb_frequencia"].filter(in_month("data_aula", month)), "fk_matricula"
    )


def _get_absences(tables: Tables) -> DataFrame:
    if _SHARED_ABSENCES in tables:
        return tables[_SHARED_ABSENCES]
    return tables["tb_frequencia"].filter("presente = false")
