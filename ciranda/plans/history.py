"""Jobs that apply incremental changes to the warehouse: surrogate keys, corrections and status history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from ciranda.functions.dates import date_key, start_of_day
from ciranda.operators.keysets import (
    bitmap_difference,
    build_key_bitmap,
    enumerate_keys,
)
from ciranda.operators.merge import merge_history, filter_new_rows, upsert
from ciranda.operators.numbering import with_surrogate_keys
from ciranda.operators.relational import lookup, scalar, top_n_per_group, union_all
from ciranda.settings import BACKFILL_CUTOFFS, FEED_START, RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED
from ciranda.sources.extracts import Source, Tables, filter_created_before, open_tables
from ciranda.sources.store import Store
from ciranda.sources.views import get_transactions
from ciranda.warehouse.dimensions import get_status_changes
from ciranda.warehouse.facts import VERSIONED_FACTS
from ciranda.warehouse.marts import dropout_risk
from ciranda.warehouse.star import populate_star

ATTENDANCE_KEYS = "chaves_ft_frequencia"
MOVEMENTS = "movimentos"
STATUS_HISTORY = "dim_aluno_historico"

_FACT_LINK_COLUMNS = ("tabela", "chave", "data_carga", "sk_aluno")


def assign_fact_keys(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoffs: Sequence[date] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Assign attendance records consecutive surrogate keys that are stable across loads.

    Runs one load per cutoff for the class sessions before it, then a final load for all sessions.
    Each load numbers the records without a key in ascending order, starting after the maximum existing
    key. ``carga`` is the store's load sequence number; each cutoff is loaded only once.
    """
    attendance = open_tables(spark, source, verify=True)["tb_frequencia"]
    store = Store(spark, output)
    loads = store.marks.setdefault(ATTENDANCE_KEYS, [])
    batches = {
        str(cutoff): attendance.filter(col("data_aula") < cutoff)
        for cutoff in cutoffs
        if str(cutoff) not in loads
    }
    for batch_label, batch in (batches | {"all": attendance}).items():
        loads.append(batch_label)
        new_keys = _assign_new_attendance_keys(batch, store.get(ATTENDANCE_KEYS))
        store.append(ATTENDANCE_KEYS, new_keys.withColumn("carga", lit(len(loads))))
        store.publish()
    return store[ATTENDANCE_KEYS]


def _assign_new_attendance_keys(
    batch: DataFrame, existing: DataFrame | None
) -> DataFrame:
    unassigned = build_key_bitmap(batch, "pk_frequencia")
    max_key = lit(0)
    if existing is not None:
        unassigned = bitmap_difference(
            unassigned, build_key_bitmap(existing, "nk_frequencia")
        )
        max_key = scalar(existing, "coalesce(max(pk_ft_frequencia), 0)")
    return (
        enumerate_keys(unassigned)
        .select("key", max_key + col("position"))
        .toDF("nk_frequencia", "pk_ft_frequencia")
    )


def finance_fact_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    cutoff: date = FEED_START,
) -> DataFrame:
    """Upsert corrected expenses and payroll into the stored transactions.

    An empty store is first seeded with the transactions created before ``cutoff``. All transactions are
    then upserted with their latest valid correction: existing rows update only the amount and load
    timestamp, and new rows are inserted in full. Returns every transaction with its merge action.
    """
    tables = open_tables(spark, source, verify=True)
    store = Store(spark, output)
    key = ["tipo_movimento", "nk_movimento"]
    if MOVEMENTS not in store:
        store.replace(
            MOVEMENTS,
            _build_movement_facts(
                get_transactions(filter_created_before(tables, cutoff)), cutoff
            ),
        )
        store.publish()
    previous = store[MOVEMENTS]
    corrected = _build_movement_facts(_apply_movement_corrections(tables), run_date)
    store.replace(
        MOVEMENTS,
        upsert(previous, corrected, key, refreshed=["valor_movimento", "dt_carga"]),
    )
    store.publish()
    return (
        store[MOVEMENTS]
        .join(
            previous.selectExpr(*key, "valor_movimento AS valor_anterior"), key, "left"
        )
        .selectExpr(
            *key,
            "sk_tempo",
            "valor_movimento",
            """CASE WHEN valor_anterior IS NULL THEN 'inserido'
                    WHEN valor_anterior <> valor_movimento THEN 'atualizado'
                    ELSE 'mantido' END AS acao""",
        )
    )


def _apply_movement_corrections(tables: Tables) -> DataFrame:
    """Return transactions with the amount and, if provided, the date from their latest positive correction."""
    key = ["tipo_movimento", "pk_despesa"]
    corrections = (
        tables[CHANGE_FEED]
        .filter("operacao IN ('corrigir_gasto', 'corrigir_pagamento') AND valor > 0")
        .selectExpr(
            "if(operacao = 'corrigir_gasto', 'gasto', 'pagamento') AS tipo_movimento",
            "fk_despesa AS pk_despesa",
            "seq",
            "valor AS valor_corrigido",
            "data_informada",
        )
    )
    corrected_cols = {
        "valor": coalesce("valor_corrigido", "valor"),
        "data_despesa": coalesce("data_informada", "data_despesa"),
    }
    return (
        get_transactions(tables)
        .join(top_n_per_group(corrections, key, [desc("seq")]), key, "left")
        .withColumns(corrected_cols)
    )


def _build_movement_facts(transactions: DataFrame, load_date: date) -> DataFrame:
    return transactions.select(
        "tipo_movimento",
        col("pk_despesa").alias("nk_movimento"),
        date_key("data_despesa").alias("sk_tempo"),
        col("valor").alias("valor_movimento"),
        start_of_day(load_date).alias("dt_carga"),
    )


def student_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of student status: each change closes one version and opens the next.

    The initial version has the registered status and starts on the student's creation date. Only the last
    valid status update per day applies. Existing versions keep their surrogate keys. Returns all versions.
    """
    tables = open_tables(spark, source, verify=True)
    store = Store(spark, output)
    initial_versions = tables["tb_aluno"].selectExpr(
        "pk_aluno AS nk_aluno",
        "situacao_aluno",
        "date(data_criacao) AS dt_inicio",
        "date(NULL) AS dt_fim",
        "true AS fl_atual",
    )
    existing = store.get(STATUS_HISTORY)
    new_students = with_surrogate_keys(
        filter_new_rows(initial_versions, existing, ["nk_aluno"]),
        "sk_aluno",
        ["nk_aluno"],
        existing,
    )
    store.append(
        STATUS_HISTORY, new_students.select("sk_aluno", *initial_versions.columns)
    )
    store.publish()

    store.replace(
        STATUS_HISTORY,
        merge_history(
            store[STATUS_HISTORY], get_status_changes(tables), "nk_aluno", "sk_aluno"
        ),
    )
    store.publish()
    return store[STATUS_HISTORY]


def warehouse_history_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load enrolments and attendance into a star schema whose student dimension tracks status as SCD Type 2.

    The result is equivalent to running a load at the end of every day: each fact references the version that
    was current on the first day it could be loaded. The dropout-risk mart, grouped by the versions' status and
    age band, is published with the star schema. Returns every fact with its version and the latest status.
    """
    star = Store(spark, output)
    populate_star(
        open_tables(spark, source, verify=True), star, run_date, VERSIONED_FACTS
    )
    star.replace(dropout_risk.__name__, dropout_risk(spark, star))
    star.publish()

    facts = union_all(
        star[fact.name]
        .select(lit(fact.name), *fact.natural_key, "data_carga", "sk_aluno")
        .toDF(*_FACT_LINK_COLUMNS)
        for fact in VERSIONED_FACTS
    )
    versions = star["dim_aluno"]
    current_status = versions.filter("fl_atual").selectExpr(
        "nk_aluno", "situacao_aluno AS situacao_atual"
    )
    return lookup(facts, versions.join(current_status, "nk_aluno"), "sk_aluno").select(
        *_FACT_LINK_COLUMNS,
        "nk_aluno",
        "dt_inicio",
        "situacao_aluno",
        "faixa_etaria",
        "fl_atual",
        "situacao_atual",
    )
