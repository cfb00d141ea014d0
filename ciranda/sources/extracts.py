"""Read the operational tables from raw extracts, a published store or existing DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ciranda.functions.dates import start_of_day
from ciranda.sources.catalog import EXTRACTS, CHANGE_FEED, TABLES, get_extract_schema
from ciranda.sources.files import Folder
from ciranda.sources.schemas import validate_file_schemas
from ciranda.sources.store import Store

Tables = Mapping[str, DataFrame]

# A job's input: a folder of ``<extract>.parquet`` files, a published store, or DataFrames by table name.
Source = str | Tables

# Key in ``Store.marks`` that points a store with only changed tables to the source of the remaining ones.
BASE_SOURCE = "fonte"


class LazyTables(Tables):
    """Tables that are opened on first access, so a job reads only the files that it needs.

    An opened table caches its file listing, so every access within a job sees the same rows.
    """

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._open(name)

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


class OverlayTables(Tables):
    """Tables that are looked up in ``overlay`` first, falling back to ``base``.

    A stacked extract in ``base`` is hidden once ``overlay`` contains one of its tables, because it is then stale.
    """

    def __init__(self, overlay: Tables, base: Tables):
        self._top, self._base = overlay, base

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return self._top[name] if name in self._top else self._base[name]

    def __contains__(self, name: object) -> bool:
        return name in set(iter(self))

    def __iter__(self) -> Iterator[str]:
        stale_extracts = {
            table.stacked_in for name, table in TABLES.items() if name in self._top
        }
        return iter(
            dict.fromkeys(
                [
                    *self._top,
                    *(name for name in self._base if name not in stale_extracts),
                ]
            )
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, source: Source, *, verify: bool = False) -> Tables:
    """Return the source's tables, keyed by name.

    Stacked extracts are available both whole and as individual tables. With ``verify``, opening an
    extract raises ``SchemaMismatchError`` if any of its files does not match the declared schema.
    A store that contains only changed tables falls back to its base source for the rest.
    """
    if isinstance(source, Mapping):
        return source
    store = Store(spark, source)
    if BASE_SOURCE in store.marks:
        return OverlayTables(
            store, open_tables(spark, store.marks[BASE_SOURCE], verify=verify)
        )
    if store.version:
        return store

    def open_table(name: str) -> DataFrame:
        if name not in EXTRACTS:
            return tables[TABLES[name].stacked_in].filter(f"origem = '{name}'")
        df = _read_extract(spark, store.root, name)
        if verify:
            validate_file_schemas(spark, name, df.inputFiles())
        return df

    folder = Folder(spark.sparkContext, source)
    missing = {
        name
        for name, table in TABLES.items()
        if table.optional and not folder.exists(f"{name}.parquet")
    }
    tables = LazyTables(
        (name for name in {**EXTRACTS, **TABLES} if name not in missing), open_table
    )
    return tables


def _read_extract(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    return spark.read.schema(get_extract_schema(extract)).parquet(
        f"{folder}/{extract}.parquet"
    )


def make_schema_validator(
    spark: SparkSession, source: str, extract: str
) -> Callable[[], None]:
    """Return a function that validates the schemas of files added to the extract since its last call."""
    validated_files: set[str] = set()

    def validate_new_files() -> None:
        new_files = (
            set(_read_extract(spark, source, extract).inputFiles()) - validated_files
        )
        validate_file_schemas(spark, extract, sorted(new_files))
        validated_files.update(new_files)

    return validate_new_files


def stream_extract(
    spark: SparkSession, source: str, extract: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<source>/<extract>.parquet`` as a stream, whether it is a folder or a single file."""
    folder = Folder(spark.sparkContext, source)
    name = f"{extract}.parquet"
    # By default Spark skips files over a week older than the newest one, which would drop late-arriving data.
    reader = spark.readStream.schema(get_extract_schema(extract)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folder.exists(name) and not folder.is_folder(name):
        # A file stream needs a folder or a glob pattern, so use a glob that matches only this file.
        name = f"{{{name}}}"
    return reader.parquet(folder.path(name))


def filter_created_before(tables: Tables, cutoff_date: date) -> Tables:
    """Filter each table to the rows created before the start of ``cutoff_date``, omitting the change feed."""
    return LazyTables(
        (name for name in tables if name != CHANGE_FEED),
        lambda name: tables[name].filter(
            col("data_criacao") < start_of_day(cutoff_date)
        ),
    )


def get_feed_changes(
    feed: DataFrame, *operations: str, columns: Iterable[str]
) -> DataFrame:
    """Select and deduplicate the feed's ``seq``, ``operacao`` and ``columns``, filtering by ``operations`` if given."""
    changes_df = feed.filter(col("operacao").isin(*operations)) if operations else feed
    return changes_df.select("seq", "operacao", *columns).distinct()
