"""Validate every file of an extract against the declared schema.

Spark reads a column that is missing from a file as null, and schema merging would also hide the problem.
"""

from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ciranda.sources.catalog import EXTRACTS

# Up to this many files, validating each one is faster than grouping them by schema first.
_SMALL_FILE_COUNT = 4


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""


def validate_file_schemas(spark: SparkSession, extract: str, files: list[str]) -> None:
    """Raise ``SchemaMismatchError`` unless every file has all of the extract's columns with the declared types."""
    for file in (
        files
        if len(files) <= _SMALL_FILE_COUNT
        else _sample_file_per_schema(spark, files)
    ):
        if mismatches := _find_schema_mismatches(
            EXTRACTS[extract], dict(spark.read.parquet(unquote(file)).dtypes)
        ):
            raise SchemaMismatchError(f"{extract}: {'; '.join(mismatches)} (in {file})")


def _find_schema_mismatches(
    expected: Mapping[str, str], actual: Mapping[str, str]
) -> list[str]:
    return [
        f"{name} is {actual.get(name, 'missing')}, declared {data_type}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]


def _sample_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Return one file per distinct schema, reading the Parquet footers on the executors.

    A file that PyArrow cannot read, such as one on a file system only Spark can access, is always returned.
    """

    def read_schema_signature(file: str) -> str:
        try:
            return ", ".join(
                f"{field.name} {field.type}" for field in pq.read_schema(file)
            )
        except (OSError, pa.ArrowException):
            return file

    def add_schema_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(read_schema_signature, batch["file"].to_pylist()), pa.string()
                ),
            )

    schemas_df = spark.createDataFrame(pa.table({"file": files})).mapInArrow(
        add_schema_signatures, "file string, layout string"
    )
    return sorted(
        row.file
        for row in schemas_df.groupBy("layout")
        .agg(F.min("file").alias("file"))
        .collect()
    )
