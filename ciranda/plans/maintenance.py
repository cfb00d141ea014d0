"""Jobs that delete rows or remap keys while preserving referential integrity, plus store compaction."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ciranda.operators.cascade import delete_rows, remap_keys, remapped_values
from ciranda.operators.concurrency import run_concurrently
from ciranda.operators.relational import top_n_per_group
from ciranda.sources.catalog import SELF_KEYED, TABLES
from ciranda.sources.extracts import Source
from ciranda.sources.revision import Revision
from ciranda.sources.store import Store
from ciranda.sources.workspace import materialize

REMAP_JOURNAL = "trocas_chave"
REMAPPED_VALUES = "chaves_trocadas"

_DELETE_OUTCOME = "if(bloqueado, 'bloqueado', 'excluido') AS resultado"


def delete_students_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete students not referenced by an alert, cascading to enrolments, attendance, waitlist entries and links.

    Returns the outcome for each requested student, with counts of the dependent rows deleted.
    """
    outcomes = _apply_deletes(
        Revision(spark, source, output), "tb_aluno", "excluir_aluno", "fk_aluno"
    )
    return outcomes.selectExpr(
        "pk_aluno",
        _DELETE_OUTCOME,
        "tb_matricula AS matriculas",
        "tb_frequencia AS frequencias",
        "tb_lista_espera AS esperas",
        "tb_aluno_responsavel AS vinculos_responsavel",
        "tb_vinculo_familiar AS vinculos_familiares",
    )


def delete_transfers_set_null(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete transfers that have no transactions, setting the foreign key to null on their attendance records.

    Returns the outcome for each requested transfer, with counts of its transactions and unlinked attendance records.
    """
    outcomes = _apply_deletes(
        Revision(spark, source, output), "tb_repasse", "excluir_repasse", "fk_repasse"
    )
    return outcomes.selectExpr(
        "pk_repasse",
        _DELETE_OUTCOME,
        "tb_gasto + tb_pagamento_funcionario AS movimentos",
        "tb_frequencia AS frequencias_desvinculadas",
    )


def _apply_deletes(
    revision: Revision, table_name: str, operation: str, feed_key_col: str
) -> DataFrame:
    """Apply a table's pending deletes from the change feed and return the latest outcome for every row ever targeted."""
    key = TABLES[table_name].key
    journal = f"exclusoes_{table_name}"
    changes = revision.pending(journal, operation, columns=[feed_key_col])
    if changes is not None:
        deletion = delete_rows(
            revision.tables, table_name, changes.select(feed_key_col)
        )
        for affected_table, transform in deletion.edits.items():
            revision.change(affected_table, transform, deletion.touched[affected_table])
            if affected_table in SELF_KEYED:
                revision.retire_keys(affected_table)
        revision.record(
            journal,
            changes.withColumnRenamed(feed_key_col, key).join(
                deletion.outcomes, key, "left"
            ),
        )
        revision.publish()
    return top_n_per_group(
        revision.store[journal].filter("bloqueado IS NOT NULL"), [key], [desc("seq")]
    )


def remap_student_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remap student keys simultaneously and cascade the changes to every referencing table.

    Rejected changes are quarantined with the rejection reason. Returns one row per changed value.
    """
    revision = Revision(spark, source, output)
    tables = revision.tables
    changes = revision.pending(
        REMAP_JOURNAL, "trocar_chave", columns=["fk_aluno", "nova_chave"]
    )
    if changes is not None:
        outcomes = revision.store.append(
            REMAP_JOURNAL, _validate_key_changes(changes, tables["tb_aluno"])
        )
        mapping = outcomes.filter("resultado = 'aceita'").select(
            "fk_aluno", "nova_chave"
        )
        for table_name, df in remap_keys(tables, "tb_aluno", mapping).items():
            revision.replace(table_name, df)
        revision.retire_keys("tb_aluno")
        revision.record(REMAPPED_VALUES, remapped_values(tables, "tb_aluno", mapping))
        revision.quarantine(REMAP_JOURNAL, outcomes.filter("resultado <> 'aceita'"))
        revision.publish()
    return revision.store[REMAPPED_VALUES]


def _validate_key_changes(changes: DataFrame, students: DataFrame) -> DataFrame:
    """Require an existing student and an unused key, then accept the first change per student and, of those, per key."""
    checked = materialize(
        changes.join(
            students.selectExpr("pk_aluno AS fk_aluno", "true AS known"),
            "fk_aluno",
            "left",
        )
        .join(
            students.selectExpr("pk_aluno AS nova_chave", "true AS used"),
            "nova_chave",
            "left",
        )
        .selectExpr(
            *changes.columns,
            """CASE WHEN known IS NULL THEN 'aluno_desconhecido'
                    WHEN nova_chave IS NULL THEN 'chave_nula'
                    WHEN used THEN 'chave_em_uso' END AS fault""",
        )
    )
    first_per_student = top_n_per_group(
        checked.filter("fault IS NULL"), ["fk_aluno"], ["seq"]
    )
    first_per_key = top_n_per_group(first_per_student, ["nova_chave"], ["seq"])
    return (
        checked.join(
            first_per_student.selectExpr("seq", "true AS first_of_student"),
            "seq",
            "left",
        )
        .join(first_per_key.selectExpr("seq", "true AS first_of_key"), "seq", "left")
        .selectExpr(
            *changes.columns,
            """CASE WHEN first_of_key THEN 'aceita'
                    WHEN first_of_student THEN 'chave_repetida'
                    ELSE coalesce(fault, 'aluno_repetido') END AS resultado""",
        )
    )


def compact_store(
    spark: SparkSession, source: str, *, max_pieces: int = 16, keep_versions: int = 2
) -> DataFrame:
    """Compact a store's fragmented tables and return the directories eligible for deletion.

    These directories are referenced only by versions older than the last ``keep_versions``. Deleting them is
    left to your own retention job, which knows whether those versions still have readers.
    """
    store = Store(spark, source)
    if fragmented_tables := [
        name for name in store if len(store.runs(name)) > max_pieces
    ]:
        run_concurrently(
            spark, (partial(store.compact, name) for name in fragmented_tables)
        )
        store.publish()
    return spark.createDataFrame(
        pa.table({"pasta": pa.array(store.expired(keep_versions), pa.string())})
    )
