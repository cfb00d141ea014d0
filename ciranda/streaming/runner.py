"""Run a streaming query that writes to a store through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ciranda.operators.relational import empty_dataframe
from ciranda.sources.store import Store
from ciranda.sources.workspace import scratch_scope


def run_stream_to_store(
    stream_df: DataFrame,
    validate_files: Callable[[], None],
    store_path: str,
    table_name: str,
    apply_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> Store:
    """Pass each micro-batch to ``apply_batch``, which publishes ``table_name`` to the store at ``store_path``.

    ``validate_files`` runs before each batch, and stops the query by raising if an input file is invalid.
    Without an ``interval``, the query processes all available data and terminates. With one, such as
    ``"5 minutes"``, it runs until it is stopped. The checkpoint is kept inside the store's folder, so
    the next run resumes from it. Returns the latest published version of the store.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validate_files()
        with scratch_scope(spark):
            apply_batch(batch_df)

    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_path}/_streams/{table_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table_name not in Store(spark, store_path):
        apply_batch(empty_dataframe(spark, stream_df.schema))
    return Store(spark, store_path)
