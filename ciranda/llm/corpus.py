"""Helpers for reading corpus tables and vocabularies, and column expressions shared by the operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return a vocabulary file's path in ``folder``, or in ``TOKENIZER_DIR`` by default. Only the driver needs it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a compact, non-null join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    identifier = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return struct(identifier.alias("id"), F.hash("text").alias("check"))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` so they pass through an operator without name collisions."""
    return struct(df["*"]).alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct built by ``pack_row`` into top-level columns, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for each element of an array function."""
    return transform(array(value), body)[0]


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``limit`` rows, selected by a hash of ``keys``.

    The input is first filtered to about ``limit`` rows, so the final sort and limit process little extra data.
    """
    sample_hash = pmod(xxhash64(lit("sample"), *keys), lit(2**52))
    fraction = limit / max(df.count(), 1)
    return (
        df
        if fraction >= 1
        else df.filter(sample_hash < fraction * 2**52).orderBy(sample_hash).limit(limit)
    )
