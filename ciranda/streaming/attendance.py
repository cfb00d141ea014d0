"""Streaming jobs for attendance ingestion and dropout risk.

Processed records are tracked in tables partitioned by month rather than in streaming state, which would
grow unbounded with one entry per record. Each batch reads only the affected partitions, shuffles only
the matching stored rows, and rewrites only the files that contain changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from ciranda.functions.dates import month_label
from ciranda.functions.numbers import flag, percentage
from ciranda.operators.keysets import (
    build_key_bitmap,
    anti_join_bitmaps,
    build_partitioned_key_bitmap,
)
from ciranda.operators.merge import filter_new_rows
from ciranda.operators.partitioning import repartition_if_needed, compute_num_partitions
from ciranda.operators.relational import top_n_per_group, union_all
from ciranda.quality.screening import admissible_rows, explain_refusals
from ciranda.settings import RISK_THRESHOLD
from ciranda.sources.catalog import TABLES
from ciranda.sources.extracts import make_schema_validator, stream_extract
from ciranda.sources.revision import ATTENDANCE_MONTH, Revision, apply_storage_layout
from ciranda.sources.store import get_month_partitions, get_quarantine_name
from ciranda.sources.views import (
    sum_session_counts,
    count_sessions,
    repartition_session_counts,
    select_parent_columns,
    session_month,
)
from ciranda.sources.workspace import materialize, new_output_folder
from ciranda.streaming.runner import run_stream_to_store

ATTENDANCE = TABLES["tb_frequencia"]
ATTENDANCE_QUARANTINE = get_quarantine_name("frequencia_recebida")
COUNTED_RECORDS = "frequencia_contada"
MONTHLY_RISK = "risco_mensal"


def attendance_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming attendance, quarantine invalid rows, and deduplicate by session.

    For each session, the valid record with the lowest primary key is kept regardless of arrival order.
    Superseded records are moved to the quarantine. Returns every record's outcome.
    """
    output_path = output or new_output_folder(spark)
    stream_df = stream_extract(spark, source, ATTENDANCE.name, files_per_batch)
    store = run_stream_to_store(
        stream_df,
        make_schema_validator(spark, source, ATTENDANCE.name),
        output_path,
        ATTENDANCE_QUARANTINE,
        lambda batch_df: ingest_attendance(
            Revision(spark, source, output_path), batch_df
        ),
        interval,
    )
    columns = ("pk_frequencia", "fk_matricula", "data_aula")
    accepted_df = store[ATTENDANCE.name].selectExpr(*columns, "'aceita' AS resultado")
    return accepted_df.union(store[ATTENDANCE_QUARANTINE].select(*columns, "resultado"))


def ingest_attendance(revision: Revision, batch_df: DataFrame) -> None:
    """Merge one batch into the attendance table and its quarantine, and publish both."""
    store, primary_key, (session_key,) = (
        revision.store,
        ATTENDANCE.key,
        ATTENDANCE.unique_keys,
    )
    batch_df, _ = apply_storage_layout(ATTENDANCE.name, batch_df)
    sessions_df = batch_df.select(*session_key)
    # Safe to collect: there is only one row per date, regardless of batch size.
    batch_dates = [day for (day,) in batch_df.select("data_aula").distinct().collect()]

    def read_matching_sessions(table_name: str) -> DataFrame:
        months = sorted({day.isoformat()[:7] for day in batch_dates if day})
        pruned_df = store[table_name].filter(
            col(ATTENDANCE_MONTH).isin(months) & col("data_aula").isin(batch_dates)
        )
        return pruned_df.join(sessions_df, list(session_key), "left_semi")

    upserts_df = top_n_per_group(
        admissible_rows(batch_df, ATTENDANCE, revision.tables),
        session_key,
        [primary_key],
    )
    processed_dfs = []
    if ATTENDANCE.name in store:
        sessions_df = materialize(sessions_df.distinct())
        existing_df = materialize(read_matching_sessions(ATTENDANCE.name))
        min_keys_df = existing_df.groupBy(*session_key).agg(
            F.min(primary_key).alias("holder")
        )
        upserts_df = materialize(
            upserts_df.join(min_keys_df, list(session_key), "left").filter(
                f"(holder <= {primary_key}) IS NOT TRUE"
            )
        )
        superseded_df = existing_df.join(upserts_df, list(session_key), "left_semi")
        if not upserts_df.filter("holder IS NOT NULL").isEmpty():
            deletes_df = materialize(
                superseded_df.select(ATTENDANCE_MONTH, primary_key)
            )
            deletes_df = deletes_df.filter(
                col(ATTENDANCE_MONTH).isin(
                    get_month_partitions(deletes_df, ATTENDANCE_MONTH)
                )
            )
            store.rewrite(
                ATTENDANCE.name,
                lambda df: filter_new_rows(df, deletes_df, [primary_key]),
                deletes_df,
            )
        batch_df, upserts_df = batch_df.unionByName(superseded_df), upserts_df.drop(
            "holder"
        )
        processed_dfs.append(
            existing_df.join(upserts_df, list(session_key), "left_anti")
        )
    if ATTENDANCE_QUARANTINE in store:
        processed_dfs.append(read_matching_sessions(ATTENDANCE_QUARANTINE))
    processed_dfs.append(store.append(ATTENDANCE.name, upserts_df, ATTENDANCE_MONTH))

    rejected_df = anti_join_bitmaps(
        batch_df,
        primary_key,
        build_key_bitmap(
            union_all(df.select(primary_key) for df in processed_dfs), primary_key
        ),
    )
    store.append(
        ATTENDANCE_QUARANTINE,
        explain_refusals(rejected_df.distinct(), ATTENDANCE, revision.tables),
        ATTENDANCE_MONTH,
    )
    revision.publish()


def attendance_risk_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: int = RISK_THRESHOLD,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each student's monthly attendance rate and dropout risk flag as attendance arrives."""
    output_path = output or new_output_folder(spark)
    stream_df = stream_extract(spark, source, ATTENDANCE.name, files_per_batch)
    store = run_stream_to_store(
        stream_df.select("pk_frequencia", "fk_matricula", "data_aula", "presente"),
        make_schema_validator(spark, source, ATTENDANCE.name),
        output_path,
        MONTHLY_RISK,
        lambda batch_df: update_monthly_risk(
            Revision(spark, source, output_path), batch_df, threshold
        ),
        interval,
    )
    return store[MONTHLY_RISK]


def update_monthly_risk(
    revision: Revision, batch_df: DataFrame, threshold: int
) -> None:
    """Merge one batch into the stored monthly rates, skipping records already counted, and publish.

    The parallelism of the aggregation, merge and write scales with the batch's row count.
    """
    store = revision.store
    tables = revision.tables
    month_col = "mes_referencia"
    bitmap_keys = [month_col, "word"]
    risk_keys = [month_col, "pk_aluno"]
    batch_df = batch_df.select("*", session_month())
    batch_bitmap_df = build_partitioned_key_bitmap(batch_df, "pk_frequencia", "mes")
    batch_bitmap_df = materialize(
        batch_bitmap_df.select(
            month_label("mes").alias(month_col), "word", "bits", "rows"
        )
    )
    # Safe to collect: there is only one row per month, regardless of batch size.
    row_counts_by_month = dict(batch_bitmap_df.groupBy(month_col).sum("rows").collect())
    month_filter = col(month_col).isin(list(row_counts_by_month))
    num_partitions = compute_num_partitions(
        store.spark, sum(row_counts_by_month.values())
    )

    def pop_matching_rows(
        table_name: str, updates_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Delete the stored rows that match ``updates_df`` on ``join_keys`` and return them for merging."""
        update_keys_df = repartition_if_needed(
            updates_df.select(*join_keys).filter(month_filter),
            num_partitions,
            *join_keys,
        )
        matched_df = store[table_name].join(update_keys_df, join_keys, "left_semi")
        store.rewrite(
            table_name,
            lambda df: filter_new_rows(df, update_keys_df, join_keys),
            update_keys_df,
        )
        return matched_df.select(*updates_df.columns)

    def append_rows(table_name: str, df: DataFrame, range_keys: list[str]) -> None:
        """Append rows, range-partitioning large batches by ``range_keys`` so no single task sorts a whole month."""
        if num_partitions > 1:
            store.replace_partitions(
                table_name,
                df.repartitionByRange(num_partitions, *range_keys),
                month_col,
                values=(),
            )
        else:
            store.append(table_name, df, month_col)

    bitmap_df = batch_bitmap_df.drop("rows")
    if COUNTED_RECORDS in store:
        existing_bitmap_df = pop_matching_rows(COUNTED_RECORDS, bitmap_df, bitmap_keys)
        batch_df = anti_join_bitmaps(
            batch_df,
            "pk_frequencia",
            repartition_if_needed(existing_bitmap_df, num_partitions, "word"),
        )
        bitmap_df = (
            repartition_if_needed(
                bitmap_df.union(existing_bitmap_df), num_partitions, *bitmap_keys
            )
            .groupBy(*bitmap_keys)
            .agg(bit_or("bits").alias("bits"))
        )
    append_rows(COUNTED_RECORDS, bitmap_df, bitmap_keys)

    enrolments_df = select_parent_columns(
        tables, "tb_matricula", col("fk_aluno").alias("pk_aluno")
    )
    counts_df = count_sessions(batch_df, "fk_matricula", "mes").join(
        enrolments_df, "fk_matricula"
    )
    counts_df = repartition_session_counts(
        counts_df, num_partitions, ["pk_aluno"], "mes"
    ).withColumn(month_col, month_label("mes"))
    counts_df = sum_session_counts(counts_df, "pk_aluno", month_col).join(
        tables["tb_aluno"], "pk_aluno", "left_semi"
    )
    if MONTHLY_RISK in store:
        counts_df = materialize(counts_df)
        counts_df = counts_df.union(
            pop_matching_rows(MONTHLY_RISK, counts_df, risk_keys)
        )
        counts_df = sum_session_counts(
            repartition_if_needed(counts_df, num_partitions, *risk_keys),
            "pk_aluno",
            month_col,
        )
    rates_df = counts_df.withColumn(
        "taxa_presenca_pct", percentage("presencas", "total_aulas")
    )
    append_rows(
        MONTHLY_RISK,
        rates_df.withColumn(
            "fl_risco_evasao", flag(f"taxa_presenca_pct < {threshold}")
        ),
        risk_keys,
    )
    revision.publish()
