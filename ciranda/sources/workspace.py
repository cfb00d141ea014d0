"""Shared storage for intermediate results and default output folders."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ciranda.sources.files import ScratchFolder

_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path in the shared folder."""
    return f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, scoped to the enclosing ``scratch_scope`` or otherwise to the application."""
    scratch = _scoped_scratch.get() or _get_application_scratch(
        spark.sparkContext, get_shared_folder(spark)
    )
    return scratch.path(uuid4().hex)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read them back, so they are computed only once.

    This survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data on exit, so long-running applications do not accumulate scratch files."""
    scratch = ScratchFolder(spark.sparkContext, get_shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.remove()


@cache
def _get_application_scratch(context: SparkContext, parent: str) -> ScratchFolder:
    return ScratchFolder(context, parent)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ciranda-")
