"""Service delivery metrics: attendance, students served and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, expr, percentile_approx

from ciranda.functions.dates import in_calendar, month_label
from ciranda.functions.numbers import percentage, safe_divide, total_or_zero
from ciranda.operators.partitioning import compute_num_partitions
from ciranda.sources.extracts import Source, open_tables
from ciranda.sources.views import (
    sum_session_counts,
    count_sessions,
    repartition_session_counts,
    get_transactions,
    select_parent_columns,
    session_month,
)

# Gives 4,096 registers per HyperLogLog++ sketch and a standard error of about 1.6%.
_DISTINCT_COUNT_DEVIATION = 0.02

# Bounds the rank error of an approximate quantile to 1/1,000 of the row count.
_QUANTILE_ACCURACY = 1000


def attendance_time_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up attendance and distinct students per centre by month, quarter, semester and year.

    Attendance is pre-aggregated by month and repartitioned by centre and student before expanding to the four levels.
    """
    tables = open_tables(spark, source)
    num_partitions = compute_num_partitions(spark, tables["tb_frequencia"].count())
    enrolments = (
        select_parent_columns(tables, "tb_matricula", "fk_aluno", "fk_turma")
        .join(select_parent_columns(tables, "tb_aluno"), "fk_aluno")
        .join(select_parent_columns(tables, "tb_turma", "id_unidade"), "fk_turma")
    )
    periods = """stack(4,
        'ano', string(year(mes)),
        'semestre', concat(year(mes), '-S', if(month(mes) <= 6, 1, 2)),
        'trimestre', concat(year(mes), '-T', quarter(mes)),
        'mes', label) AS (nivel, periodo)"""
    counts = count_sessions(
        tables["tb_frequencia"].filter(in_calendar("data_aula")),
        "fk_matricula",
        session_month(),
    )
    by_period = (
        repartition_session_counts(
            counts.join(enrolments, "fk_matricula"),
            num_partitions,
            ["id_unidade", "fk_aluno"],
            "mes",
        )
        .withColumn("label", month_label("mes"))
        .selectExpr("*", periods)
    )
    return (
        sum_session_counts(by_period, "id_unidade", "nivel", "periodo", "fk_aluno")
        .groupBy("id_unidade", "nivel", "periodo")
        .agg(
            F.sum("total_aulas").alias("total_aulas"),
            F.sum("presencas").alias("presencas"),
            count("*").alias("alunos"),
        )
        .withColumn("taxa_presenca_pct", percentage("presencas", "total_aulas"))
    )


def funding_per_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Return attendance, students served, spending and cost per attended session for each funding transfer."""
    tables = open_tables(spark, source)
    num_partitions = compute_num_partitions(spark, tables["tb_frequencia"].count())
    counts = (
        count_sessions(tables["tb_frequencia"], "fk_repasse", "fk_matricula")
        .join(
            select_parent_columns(tables, "tb_matricula", "fk_aluno"),
            "fk_matricula",
            "left",
        )
        .withColumn("student_served", expr("if(presencas > 0, fk_aluno, NULL)"))
    )
    attendance_totals = (
        repartition_session_counts(
            counts, num_partitions, ["fk_repasse", "student_served"]
        )
        .groupBy("fk_repasse")
        .agg(
            expr("sum(total_aulas) AS total_aulas"),
            expr("sum(presencas) AS presencas"),
            expr("count(DISTINCT student_served) AS alunos_atendidos"),
        )
    )
    spending_totals = (
        get_transactions(tables)
        .groupBy("fk_repasse")
        .agg(F.sum("valor").alias("total_desembolsado"))
    )
    return (
        select_parent_columns(tables, "tb_repasse", "nome_programa", "mes_referencia")
        .join(attendance_totals, "fk_repasse", "left")
        .join(spending_totals, "fk_repasse", "left")
        .fillna(0, ["total_aulas", "presencas", "alunos_atendidos"])
        .withColumn("total_desembolsado", total_or_zero("total_desembolsado"))
        .withColumn(
            "custo_por_presenca", safe_divide("total_desembolsado", "presencas", 22, 2)
        )
        .withColumnRenamed("fk_repasse", "pk_repasse")
    )


def approx_students_served(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct students who attended each year, per funding programme and for the whole network.

    The estimate depends only on the set of students, not on row order, duplicates or partitioning.
    """
    tables = open_tables(spark, source)
    return (
        tables["tb_frequencia"]
        .filter("presente = true")
        .selectExpr("fk_matricula", "fk_repasse", "year(data_aula) AS ano")
        .distinct()
        .join(select_parent_columns(tables, "tb_matricula", "fk_aluno"), "fk_matricula")
        .join(
            select_parent_columns(tables, "tb_repasse", "nome_programa"),
            "fk_repasse",
            "left",
        )
        .selectExpr(
            "fk_aluno",
            "ano",
            "stack(2, 'rede', '', 'programa', nome_programa) AS (nivel, nome_programa)",
        )
        .filter("nome_programa IS NOT NULL")
        .groupBy("nivel", "ano", "nome_programa")
        .agg(
            approx_count_distinct("fk_aluno", _DISTINCT_COUNT_DEVIATION).alias(
                "alunos_estimados"
            )
        )
    )


def approx_expense_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of expense amounts per category."""
    quantiles = percentile_approx("valor", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        open_tables(spark, source)["tb_gasto"]
        .filter("nome_categoria IS NOT NULL")
        .groupBy("nome_categoria")
        .agg(count("*").alias("qtd_lancamentos"), quantiles.alias("q"))
        .selectExpr(
            "nome_categoria",
            "qtd_lancamentos",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
