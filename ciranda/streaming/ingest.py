"""Streaming ingestion for any operational table, validating new rows against that table's insert rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ciranda.enrolment.allocation import allocate_seats
from ciranda.enrolment.waitlist import judge_waitlist_requests
from ciranda.functions.dates import age_on
from ciranda.operators.merge import filter_new_rows
from ciranda.operators.relational import empty_dataframe
from ciranda.quality.screening import (
    admissible_rows,
    explain_refusals,
    faulty_entries,
    rows_to_load,
)
from ciranda.settings import CENTRE_LIMIT, MAX_AGE, MIN_AGE, QUEUE_LIMIT, RUN_DATE
from ciranda.sources.catalog import TABLES, Table
from ciranda.sources.extracts import (
    OverlayTables,
    Tables,
    make_schema_validator,
    stream_extract,
)
from ciranda.sources.revision import Revision, apply_storage_layout
from ciranda.sources.store import get_quarantine_name
from ciranda.sources.workspace import materialize, new_output_folder
from ciranda.streaming.runner import run_stream_to_store


def guarded_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "tb_aluno",
    run_date: date = RUN_DATE,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate, deduplicate and store the incoming rows of one table (students by default).

    The same catalog rules apply as in the operational load. New rows must also pass the insert rules
    as of ``run_date``, in key order: the age range for students, admission for enrolments and the
    queue limit for waitlist entries. Each row is validated once, on first arrival, and existing rows
    take precedence in unique key conflicts. Returns every row's key and outcome.
    """
    output_path = output or new_output_folder(spark)
    table_spec = TABLES[table]
    extract_name = table_spec.stacked_in or table
    stream_df = stream_extract(spark, source, extract_name, files_per_batch)
    store = run_stream_to_store(
        stream_df.filter(f"origem = '{table}'") if table_spec.stacked_in else stream_df,
        make_schema_validator(spark, source, extract_name),
        output_path,
        _get_ingest_quarantine_name(table_spec),
        lambda batch_df: ingest_rows(
            Revision(spark, source, output_path), table_spec, batch_df, run_date
        ),
        interval,
    )
    accepted_df = store[table].selectExpr(
        f"{table_spec.key} AS chave", "'carregada' AS resultado"
    )
    return accepted_df.union(
        store[_get_ingest_quarantine_name(table_spec)].select(
            table_spec.key, "resultado"
        )
    )


def ingest_rows(
    revision: Revision, table: Table, batch_df: DataFrame, run_date: date
) -> None:
    """Append a batch's previously unseen rows to the table or its quarantine, and publish."""
    store, join_keys = revision.store, [table.key]
    existing_df = store.get(table.name)
    quarantine_name = _get_ingest_quarantine_name(table)
    new_df = materialize(
        filter_new_rows(
            filter_new_rows(batch_df.distinct(), existing_df, join_keys),
            store.get(quarantine_name),
            join_keys,
        )
    )
    # Override the source's copy of the table: it is the stream's input and must not be treated as existing data.
    tables = OverlayTables(
        {
            table.name: (
                empty_dataframe(store.spark, new_df.schema)
                if existing_df is None
                else existing_df
            )
        },
        revision.tables,
    )
    violations_df = _find_insert_violations(
        admissible_rows(new_df, table, tables), table, tables, run_date
    )
    valid_df = rows_to_load(
        filter_new_rows(new_df, violations_df, join_keys), table, tables, existing_df
    )
    inserted_df = store.append(table.name, *apply_storage_layout(table.name, valid_df))

    rejected_df = explain_refusals(
        filter_new_rows(new_df, inserted_df, join_keys), table, tables
    )
    if violations_df is not None:
        reason_exprs = {
            "resultado": "coalesce(rule, resultado)",
            "motivos": "if(rule IS NULL, motivos, array(rule))",
        }
        rejected_df = rejected_df.join(violations_df, join_keys, "left").selectExpr(
            *(
                f"{reason_exprs.get(column, column)} AS {column}"
                for column in rejected_df.columns
            )
        )
    revision.record(quarantine_name, rejected_df)
    if table.lists:
        revision.quarantine("entradas_recebidas", faulty_entries(new_df, table))
    revision.publish()


def _find_insert_violations(
    df: DataFrame, table: Table, tables: Tables, run_date: date
) -> DataFrame | None:
    """Return the key and violated ``rule`` of each row that fails an insert rule, or None if the table defines none."""

    def to_requests(date_col: str, status_col: str) -> DataFrame:
        alias_exprs = (
            f"{table.key} AS seq",
            f"{date_col} AS data_informada",
            f"{status_col} AS situacao",
        )
        return df.selectExpr(*alias_exprs, "fk_aluno", "fk_turma", "false AS da_fila")

    match table.name:
        case "tb_aluno":
            is_valid_age = age_on("data_nascimento", run_date).between(MIN_AGE, MAX_AGE)
            return df.filter(~is_valid_age).select(
                table.key, lit("idade").alias("rule")
            )
        case "tb_matricula":
            requests_df = to_requests("data_matricula", "situacao_matricula")
            outcomes_df, _ = allocate_seats(
                tables, run_date, CENTRE_LIMIT, requests=requests_df
            )
        case "tb_lista_espera":
            outcomes_df = judge_waitlist_requests(
                tables, to_requests("data_solicitacao", "status_espera"), QUEUE_LIMIT
            )
        case _:
            return None
    return materialize(
        outcomes_df.filter("resultado <> 'aceita'").selectExpr(
            f"seq AS {table.key}", "resultado AS rule"
        )
    )


def _get_ingest_quarantine_name(table: Table) -> str:
    return get_quarantine_name(f"recebidos_{table.name}")
