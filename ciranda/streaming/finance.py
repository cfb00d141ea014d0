"""Streaming job that updates transfer balances from expenses and payroll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ciranda.functions.numbers import MONEY_TOTAL_TYPE
from ciranda.operators.merge import filter_new_rows
from ciranda.sources.extracts import make_schema_validator, stream_extract
from ciranda.sources.revision import Revision
from ciranda.sources.views import to_transactions
from ciranda.sources.workspace import materialize, new_output_folder
from ciranda.streaming.runner import run_stream_to_store

BALANCES = "saldos_repasse"


def transfer_balance_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each transfer's balance as expenses and payroll arrive, and flag overspending.

    Running totals are kept in streaming state, one small row per transfer. Each batch emits cumulative
    totals for the affected transfers rather than deltas, so the write is idempotent.
    """
    output_path = output or new_output_folder(spark)
    totals_df = (
        to_transactions(stream_extract(spark, source, "tb_despesa", files_per_batch))
        .groupBy(col("fk_repasse").alias("pk_repasse"))
        .agg(count("*").alias("movimentos"), F.sum("valor").alias("total_desembolsado"))
    )
    store = run_stream_to_store(
        totals_df,
        make_schema_validator(spark, source, "tb_despesa"),
        output_path,
        BALANCES,
        lambda batch_df: store_balances(Revision(spark, source, output_path), batch_df),
        interval,
    )
    return store[BALANCES]


def store_balances(revision: Revision, totals_df: DataFrame) -> None:
    """Upsert the balances of the transfers in ``totals_df``, and publish."""
    # Spark commits streaming state as the batch is read, so read all of it, exactly once.
    totals_df = materialize(totals_df)
    balances_df = (
        revision.tables["tb_repasse"]
        .join(totals_df, "pk_repasse")
        .selectExpr(
            *totals_df.columns,
            f"cast(valor_repasse - total_desembolsado AS {MONEY_TOTAL_TYPE}) AS saldo_disponivel",
            "total_desembolsado > valor_repasse AS estourado",
        )
    )
    store = revision.store
    if BALANCES in store:
        store.rewrite(
            BALANCES,
            lambda df: filter_new_rows(df, totals_df, ["pk_repasse"]),
            totals_df.select("pk_repasse"),
        )
    store.append(BALANCES, balances_df)
    revision.publish()
