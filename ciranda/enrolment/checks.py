"""Read-only validation of individual requests and stored data against the enrolment rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ciranda.enrolment.occupancy import (
    centre_counts,
    class_counts,
    class_room,
    queue_lengths,
)
from ciranda.functions.dates import age_on, fits_class_band
from ciranda.operators.relational import lookup, union_all
from ciranda.settings import CENTRE_LIMIT, QUEUE_LIMIT, RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED
from ciranda.sources.extracts import Source, get_feed_changes, open_tables
from ciranda.sources.views import get_active_enrolments, select_parent_columns


def enrolment_request_precheck(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    centre_limit: int = CENTRE_LIMIT,
) -> DataFrame:
    """Check each request independently against the stored data and flag violations of the five admission rules."""
    tables = open_tables(spark, source)
    enrolled = (
        get_active_enrolments(tables)
        .selectExpr("fk_aluno", "true AS enrolled")
        .distinct()
    )
    students = select_parent_columns(
        tables, "tb_aluno", age_on("data_nascimento", run_date).alias("idade")
    )
    active_changes = tables[CHANGE_FEED].filter("situacao = 'ativa'")
    requests = get_feed_changes(
        active_changes, "matricular", columns=["fk_aluno", "fk_turma", "da_fila"]
    )
    requests = lookup(requests, students.join(enrolled, "fk_aluno", "left"), "fk_aluno")
    return lookup(requests, class_room(tables, centre_limit), "fk_turma").select(
        "seq",
        "fk_aluno",
        "fk_turma",
        expr("enrolled IS NOT NULL AS ja_ativa"),
        (~fits_class_band("idade")).alias("fora_da_faixa"),
        expr("seats <= 0 AS turma_cheia"),
        expr("places <= 0 AS limite_unidade"),
        expr("waiting > 0 AND da_fila IS NOT TRUE AS fura_fila"),
    )


def audit_enrolment_rules(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    centre_limit: int = CENTRE_LIMIT,
    queue_limit: int = QUEUE_LIMIT,
) -> DataFrame:
    """Find duplicate enrolments, age band mismatches and over-capacity classes, centres and waitlists in stored data.

    ``chave`` is the key of the offending student, enrolment, class or centre, and ``valor`` is its count or age.
    """
    tables = open_tables(spark, source)
    duplicate_enrolments = (
        get_active_enrolments(tables).groupBy("fk_aluno").count().filter("count > 1")
    )
    age_band_mismatches = (
        get_active_enrolments(tables)
        .join(
            select_parent_columns(
                tables, "tb_aluno", age_on("data_nascimento", run_date).alias("idade")
            ),
            "fk_aluno",
        )
        .join(
            select_parent_columns(
                tables, "tb_turma", "faixa_etaria_inicio", "faixa_etaria_fim"
            ),
            "fk_turma",
        )
        .filter(~fits_class_band("idade"))
    )
    classes_over_capacity = class_counts(tables, "capacidade_max").filter(
        "enrolled > greatest(capacidade_max, 0)"
    )
    centres_over_limit = centre_counts(tables).filter(
        f"enrolled + staff > {centre_limit}"
    )
    queues_over_limit = queue_lengths(tables).filter(f"waiting > {queue_limit}")
    violations = (
        duplicate_enrolments.selectExpr("'matricula_unica'", "fk_aluno", "count"),
        age_band_mismatches.selectExpr(
            "'faixa_etaria'", "pk_matricula", "bigint(idade)"
        ),
        classes_over_capacity.selectExpr("'capacidade'", "fk_turma", "enrolled"),
        centres_over_limit.selectExpr(
            "'limite_unidade'", "id_unidade", "enrolled + staff"
        ),
        queues_over_limit.selectExpr("'limite_fila'", "id_unidade", "waiting"),
    )
    return union_all(df.toDF("regra", "chave", "valor") for df in violations)
