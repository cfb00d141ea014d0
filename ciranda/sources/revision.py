"""Stage changes to the operational tables and publish them atomically."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ciranda.functions.dates import month_label
from ciranda.operators.concurrency import run_concurrently
from ciranda.operators.merge import Transform, filter_new_rows, update_rows
from ciranda.sources.catalog import EXTRACTS, CHANGE_FEED, TABLES, get_declared_tables
from ciranda.sources.extracts import (
    BASE_SOURCE,
    OverlayTables,
    Source,
    Tables,
    get_feed_changes,
    open_tables,
)
from ciranda.sources.store import Store, get_quarantine_name
from ciranda.sources.workspace import materialize

ATTENDANCE_MONTH = "mes_aula"

_MAX_KEY_TEMPLATE = "maior_chave/{}"


def apply_storage_layout(name: str, df: DataFrame) -> tuple[DataFrame, str | None]:
    """Project ``df`` to the table's storage schema and return it with the partition column, if any.

    Attendance is partitioned by month; the other tables are stored as declared.
    """
    df = df.selectExpr(*EXTRACTS[TABLES[name].stacked_in or name])
    if name != "tb_frequencia":
        return df, None
    return df.withColumn(ATTENDANCE_MONTH, month_label("data_aula")), ATTENDANCE_MONTH


class Revision:
    """Stages a job's writes and publishes them atomically to the store at ``output``.

    ``tables`` reads each table from that store, falling back to ``source``, so jobs that share an
    output build on each other's changes.

    A job that applies feed changes records each ``seq`` in a journal table, in the same version as
    the resulting writes. ``pending`` excludes journalled changes, so reruns and restarts are idempotent.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str | None):
        self.store = Store(spark, output)
        self.tables: Tables = OverlayTables(
            self.store, open_tables(spark, source, verify=True)
        )
        is_complete = all(table.name in self.store for table in get_declared_tables(()))
        if (
            isinstance(source, str)
            and not is_complete
            and source.rstrip("/") != self.store.root
        ):
            self.store.marks.setdefault(BASE_SOURCE, source)
        self._writes: list[Callable[[], object]] = []

    def pending(
        self,
        journal: str,
        *operations: str,
        columns: Iterable[str],
        feed: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the changes not yet recorded in the journal, filtered by ``operations`` if given.

        ``feed`` defaults to the source's change feed. Returns None if the journal already contains
        every change, so that a job with no new changes rewrites no tables.
        """
        changes_df = get_feed_changes(
            self.tables[CHANGE_FEED] if feed is None else feed,
            *operations,
            columns=columns
        )
        if journal not in self.store:
            return changes_df
        # Filter on the ``seq`` range of these changes so Parquet statistics can skip the rest of the journal.
        journal_df = self.store[journal].filter(
            col("seq").between(*changes_df.selectExpr("min(seq)", "max(seq)").first())
        )
        changes_df = materialize(filter_new_rows(changes_df, journal_df, ["seq"]))
        return None if changes_df.isEmpty() else changes_df

    def replace(self, name: str, df: DataFrame) -> None:
        """Stage a full overwrite of an operational table with ``df``."""
        self._writes.append(
            partial(self.store.replace, name, *apply_storage_layout(name, df))
        )

    def change(
        self,
        name: str,
        transform: Transform,
        *key_dfs: DataFrame,
        added: DataFrame | None = None
    ) -> None:
        """Apply ``transform`` to a table and append the ``added`` rows.

        ``transform`` must update or delete only rows that match one of ``key_dfs``. If the table is
        already in the store, only the files that contain such rows are rewritten.
        """
        if name not in self.store:
            df = transform(self.tables[name])
            self.replace(
                name,
                (
                    df
                    if added is None
                    else df.unionByName(added, allowMissingColumns=True)
                ),
            )
            return

        def write() -> None:
            self.store.rewrite(
                name, lambda df: apply_storage_layout(name, transform(df))[0], *key_dfs
            )
            if added is not None:
                self.store.append(name, *apply_storage_layout(name, added))

        self._writes.append(write)

    def update(
        self, name: str, updates_df: DataFrame, added: DataFrame | None = None
    ) -> None:
        """Update rows by primary key with the columns in ``updates_df``, and append the ``added`` rows."""
        key = TABLES[name].key
        self.change(
            name,
            lambda df: update_rows(df, updates_df, key),
            updates_df.select(key),
            added=added,
        )

    def used_keys(self, name: str) -> DataFrame:
        """Return the table's current keys and their high-water mark. New keys must exceed all of them."""
        key = TABLES[name].key
        high_water_mark = lit(
            self.store.marks.get(_MAX_KEY_TEMPLATE.format(name))
        ).cast("long")
        return (
            self.tables[name]
            .select(key)
            .union(self.store.spark.range(1, numPartitions=1).select(high_water_mark))
        )

    def retire_keys(self, name: str, *extra_key_dfs: DataFrame) -> None:
        """Record the high-water mark of the table's keys and ``extra_key_dfs``, so deleted keys are never reused."""
        keys_df = reduce(
            lambda acc, df: acc.union(df), extra_key_dfs, self.used_keys(name)
        )
        (self.store.marks[_MAX_KEY_TEMPLATE.format(name)],) = keys_df.agg(
            F.max(TABLES[name].key)
        ).first()

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows to an operational table, copying the table from the source if it is not in the store."""
        if name in self.store:
            self._writes.append(
                partial(self.store.append, name, *apply_storage_layout(name, df))
            )
        else:
            self.replace(
                name, self.tables[name].unionByName(df, allowMissingColumns=True)
            )

    def record(self, journal: str, df: DataFrame) -> None:
        """Append rows to a journal."""
        self._writes.append(partial(self.store.append, journal, df))

    def quarantine(self, journal: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to the journal's quarantine table."""
        self.record(get_quarantine_name(journal), rejected_df)

    def publish(self) -> None:
        """Run the staged writes concurrently and publish them as a single version."""
        writes, self._writes = self._writes, []
        run_concurrently(self.store.spark, writes)
        self.store.publish()
