"""Jobs that register and update students."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ciranda.enrolment.registration import (
    FORM_FIELDS,
    STUDENTS,
    judge_forms,
    judge_updates,
    read_forms,
    updated_students,
)
from ciranda.quality.screening import with_defaults
from ciranda.settings import RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED
from ciranda.sources.extracts import Source, get_feed_changes, open_tables
from ciranda.sources.revision import Revision
from ciranda.sources.store import Store

FORMS = "formularios"
INTAKE_JOURNAL = "cadastros"
UPDATE_JOURNAL = "atualizacoes_aluno"


def student_defaults(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Parse registration forms into string columns, applying the declared defaults to missing fields.

    Values are not validated. Forms that are not JSON objects are quarantined with their raw text.
    """
    changes = get_feed_changes(
        open_tables(spark, source, verify=True)[CHANGE_FEED],
        "inserir_aluno",
        columns=["dados"],
    )
    forms = with_defaults(read_forms(changes), STUDENTS, run_date).withColumn(
        "resultado", lit("ilegivel")
    )
    store = Store(spark, output)
    store.forget(FORMS)
    store.append_or_quarantine(
        FORMS,
        forms,
        refused=~col("legivel"),
        columns=["seq", *FORM_FIELDS, "data_criacao"],
        quarantine_columns=["seq", "dados", "resultado"],
    )
    store.publish()
    return store[FORMS]


def student_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Register students from their forms, in order: apply defaults, validate, skip existing IDs, assign keys.

    Rejected forms are quarantined with their raw text. Returns each form's outcome and new key.
    """
    revision = Revision(spark, source, output)
    changes = revision.pending(INTAKE_JOURNAL, "inserir_aluno", columns=["dados"])
    if changes is not None:
        outcomes = judge_forms(
            changes,
            revision.tables["tb_aluno"],
            revision.used_keys("tb_aluno"),
            run_date,
        )
        inserted = outcomes.filter("resultado = 'inserido'").select(
            "pk_aluno", *FORM_FIELDS
        )
        revision.insert("tb_aluno", with_defaults(inserted, STUDENTS, run_date))
        revision.record(INTAKE_JOURNAL, outcomes.select("seq", "resultado", "pk_aluno"))
        revision.quarantine(
            INTAKE_JOURNAL,
            outcomes.filter("resultado <> 'inserido'").select(
                "seq", "dados", "resultado"
            ),
        )
        revision.publish()
    return revision.store[INTAKE_JOURNAL]


def apply_student_updates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Apply status and birth-date updates in order, quarantining those that fail validation.

    Returns each student's final values with counts of accepted and rejected updates.
    """
    revision = Revision(spark, source, output)
    store = revision.store
    students = revision.tables["tb_aluno"]
    changes = revision.pending(
        UPDATE_JOURNAL,
        "alterar_situacao",
        "alterar_nascimento",
        columns=["fk_aluno", "situacao", "data_informada"],
    )
    is_rejected = "resultado NOT IN ('aceita', 'ignorada')"
    if changes is not None:
        outcomes = store.append(
            UPDATE_JOURNAL, judge_updates(changes, students, run_date)
        )
        updated_keys = outcomes.filter("resultado = 'aceita'").selectExpr(
            "fk_aluno AS pk_aluno"
        )
        revision.change(
            "tb_aluno", lambda df: updated_students(df, outcomes), updated_keys
        )
        revision.quarantine(UPDATE_JOURNAL, outcomes.filter(is_rejected))
        revision.publish()

    update_counts = (
        store[UPDATE_JOURNAL]
        .groupBy(col("fk_aluno").alias("pk_aluno"))
        .agg(
            expr("count_if(resultado = 'aceita') AS aceitas"),
            expr(f"count_if({is_rejected}) AS recusadas"),
        )
    )
    final_values = store["tb_aluno"].select(
        "pk_aluno", "situacao_aluno", "data_nascimento"
    )
    return final_values.join(update_counts, "pk_aluno", "left").fillna(
        0, ["aceitas", "recusadas"]
    )
