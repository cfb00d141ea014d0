"""Versioned Parquet storage with atomic multi-table commits.

Writes go to new folders, and a small JSON manifest that lists each table's folders is created
last. Until then readers see the previous version, so a failed job never exposes partial writes.
Files are never overwritten or deleted. A store supports one writer at a time.
When only some of a folder's files are rewritten, the manifest lists its remaining files individually.

    <root>/_versions/00000002.json
    <root>/run=00000002-<id>/table=<name>/[<partition>=<value>/]part-*.parquet
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ciranda.operators.relational import empty_dataframe, union_all
from ciranda.sources.files import Folder
from ciranda.sources.workspace import new_output_folder

_VERSIONS_DIR = "_versions"

# Spark's folder name for the rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store(Mapping[str, DataFrame]):
    """A published snapshot of a set of tables, plus any later writes made through this instance.

    ``root`` defaults to a new folder in the shared workspace and ``version`` to the latest.
    ``marks`` holds small JSON metadata values, such as a stream's progress, published with the tables.
    With ``packed``, all tables are compressed with zstd, not just the partitioned ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        version: int | None = None,
        packed: bool = False,
    ):
        self.spark, self._packed = spark, packed
        self._folder = Folder(spark.sparkContext, root or new_output_folder(spark))
        self.root = self._folder.root
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._folder.read_text(_get_manifest_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict = manifest.get("marks", {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's folders and individual files, for tools that read Parquet directly."""
        return [self._folder.path(folder) for folder in self._tables[name]["folders"]]

    def changes_since(self, previous: "Store", name: str) -> dict[str, DataFrame]:
        """Return the table's rows, split by a file-level diff against an earlier version of this store.

        That version contains the ``kept`` and ``dropped`` rows, and this one the ``kept`` and ``added`` rows.
        A rewritten row appears in both ``dropped`` and ``added``.
        """
        old_entry = previous._tables[name]
        new_entry = self._tables[name]
        old_paths = set(old_entry["folders"])
        new_paths = set(new_entry["folders"])
        return {
            "kept": self._read({**new_entry, "folders": sorted(old_paths & new_paths)}),
            "dropped": self._read(
                {**old_entry, "folders": sorted(old_paths - new_paths)}
            ),
            "added": self._read(
                {**new_entry, "folders": sorted(new_paths - old_paths)}
            ),
        }

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._tables[name] = self._write(name, df, partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, values: Collection
    ) -> None:
        """Drop the partitions listed in ``values`` and append ``df``; other partitions are not rewritten.

        ``df`` is written with its existing partitioning, without a shuffle.
        """
        dropped_partitions = tuple(f"/{partition_by}={value}/" for value in values)
        self._extend(
            name,
            self._describe(self._write_files(name, df, partition_by), df, partition_by),
            dropped_partitions,
        )

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        *key_dfs: DataFrame,
    ) -> None:
        """Apply ``transform`` only to the files that contain a row matching one of ``key_dfs`` (copy-on-write).

        Each of ``key_dfs`` is joined on all of its columns, and the matching file paths are collected
        to the driver. If no files match, nothing is written.
        """
        entry = self._tables[name]
        if not entry["folders"]:
            return
        table_df = self._read(entry, "_metadata.file_path AS _file")
        matches_df = union_all(
            table_df.join(key_df, key_df.columns, "left_semi").select("_file")
            for key_df in key_dfs
        )
        if not (
            affected_files := {
                _get_relative_path(file) for (file,) in matches_df.distinct().collect()
            }
        ):
            return
        affected_folders = {file.rpartition("/")[0] for file in affected_files}
        current_paths = [
            path
            for folder in entry["folders"]
            for path in (
                self._files(folder) if folder in affected_folders else [folder]
            )
        ]
        new_entry = self._write(
            name,
            transform(self._read({**entry, "folders": sorted(affected_files)})),
            entry["partition_by"],
        )
        self._tables[name] = {
            **entry,
            "folders": [path for path in current_paths if path not in affected_files],
        }
        self._extend(name, new_entry)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by repeated appends into one folder of well-sized files."""
        partition_by = self._tables[name]["partition_by"]
        self.replace(
            name,
            self[name] if partition_by else self[name].hint("rebalance"),
            partition_by,
        )

    def runs(self, name: str) -> set[str]:
        """Return the top-level run folders, one per write, that contain the table's files."""
        return {folder.partition("/")[0] for folder in self._tables[name]["folders"]}

    def expired(self, keep_versions: int) -> list[str]:
        """Return the run folders not used by the last ``keep_versions`` versions or by an in-progress write."""
        retained_versions = range(
            max(self.version - max(keep_versions, 1), 0) + 1, self.version + 1
        )
        snapshots = [
            Store(self.spark, self.root, version) for version in retained_versions
        ]
        referenced_runs = {
            run
            for snapshot in snapshots
            for name in snapshot
            for run in snapshot.runs(name)
        }
        published_runs = [
            run
            for run in self._folder.children("", "run=*")
            if run < f"run={self.version + 1:08d}"
        ]
        return [
            self._folder.path(run)
            for run in published_runs
            if run not in referenced_runs
        ]

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` without rewriting existing files, and return the appended rows read back from storage."""
        new_entry = self._write(name, df, partition_by)
        self._extend(name, new_entry)
        return self._read(new_entry)

    def append_or_quarantine(
        self,
        name: str,
        df: DataFrame,
        refused: Column,
        columns: list[str],
        quarantine_columns: list[str],
        partition_by: str | None = None,
    ) -> DataFrame:
        """In one pass, append accepted rows to the table and replace its quarantine table with the rejected rows.

        Both outputs are written as partitions of one folder: rows matching ``refused`` go to the null
        partition, so accepted rows must have a non-null partition value. There is no shuffle, so each task
        writes one file per partition value in its data. Returns the appended rows, read back from storage.
        """
        split_column = partition_by or "accepted"
        shared_columns = [column for column in columns if column in quarantine_columns]
        df = df.withColumn("_refused", refused).selectExpr(
            *shared_columns,
            *(
                f"if(_refused, NULL, {column}) AS {column}"
                for column in columns
                if column not in shared_columns
            ),
            *(
                f"if(_refused, {column}, NULL) AS {column}"
                for column in quarantine_columns
                if column not in shared_columns
            ),
            *([] if partition_by else [f"if(_refused, NULL, true) AS {split_column}"]),
        )
        folder = self._write_files(name, df, split_column)
        quarantine_path = f"{folder}/{split_column}={_NULL_PARTITION}"
        accepted_entry = self._describe(
            folder if partition_by else f"{folder}/{split_column}=true",
            df[columns],
            partition_by,
        )
        accepted_entry["folders"] = [
            path for path in accepted_entry["folders"] if path != quarantine_path
        ]
        self._extend(name, accepted_entry)
        self._tables[get_quarantine_name(name)] = self._describe(
            quarantine_path, df[quarantine_columns]
        )
        return self._read(accepted_entry)

    def forget(self, name: str) -> None:
        """Drop the table from the next version. Its files are retained for earlier versions."""
        self._tables.pop(name, None)

    def publish(self) -> None:
        """Atomically commit all writes as the next version; fail if another writer has already published it.

        Simultaneous commits are detected only on file systems where a rename fails if the destination exists.
        """
        manifest = json.dumps(
            {"tables": self._tables, "marks": self.marks}, sort_keys=True
        )
        self._folder.create_text(_get_manifest_path(self.version + 1), manifest)
        self.version += 1

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no full listing is needed."""

        def is_unpublished(version: int) -> bool:
            return not self._folder.exists(_get_manifest_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> dict:
        return self._describe(
            self._write_files(
                name, _rebalance_by_partition(df, partition_by), partition_by
            ),
            df,
            partition_by,
        )

    def _write_files(self, name: str, df: DataFrame, partition_by: str | None) -> str:
        folder = f"run={self.version + 1:08d}-{uuid4().hex[:12]}/table={name}"
        # Partitioned tables are large and consist mostly of keys, which zstd compresses far better than the default.
        compression = "zstd" if partition_by or self._packed else None
        df.write.parquet(
            self._folder.path(folder), partitionBy=partition_by, compression=compression
        )
        return folder

    def _describe(
        self, folder: str, df: DataFrame, partition_by: str | None = None
    ) -> dict:
        if partition_by:
            folders = [
                f"{folder}/{child}"
                for child in self._folder.children(folder, f"{partition_by}=*")
            ]
        else:
            folders = [folder] if self._folder.exists(folder) else []
        return {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "folders": folders,
        }

    def _extend(
        self, name: str, new_entry: dict, dropped_partitions: tuple[str, ...] = ()
    ) -> None:
        entry = self._tables.get(name, {**new_entry, "folders": []})
        if _get_table_layout(entry) != _get_table_layout(new_entry):
            raise ValueError(
                f"{name} is stored as {_get_table_layout(entry)} and cannot take {_get_table_layout(new_entry)}"
            )
        retained_paths = [
            folder
            for folder in entry["folders"]
            if not any(part in f"{folder}/" for part in dropped_partitions)
        ]
        self._tables[name] = {**entry, "folders": retained_paths + new_entry["folders"]}

    def _files(self, folder: str) -> list[str]:
        return [f"{folder}/{file}" for file in self._folder.children(folder, "part-*")]

    def _read(self, entry: dict, *extra_columns: str) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema)
        paths = [self._folder.path(folder) for folder in entry["folders"]]
        if entry["partition_by"]:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*paths).selectExpr(*schema.names, *extra_columns)


def get_quarantine_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"quarentena_{name}"


def get_month_partitions(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct month partition values. The result is bounded by the number of months, not rows."""
    return [month for (month,) in df.select(column).distinct().collect()]


def _get_relative_path(file: str) -> str:
    return file[file.rindex("/run=") + 1 :]


def _get_manifest_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"


def _get_table_layout(entry: dict) -> tuple[dict[str, str], str | None]:
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(entry["schema"])
    }
    return column_types, entry["partition_by"]


def _rebalance_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files; Spark still splits oversized partitions."""
    return df.hint("rebalance", partition_by) if partition_by else df
