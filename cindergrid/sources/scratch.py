"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives lost executors, cuts the lineage, and gives the planner true sizes.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cindergrid.execution import has_small_input
from cindergrid.sources.files import TemporaryFolder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _application_folder(application_id: str, shared_folder: str) -> str:
    return TemporaryFolder(
        SparkSession.active(), shared_folder, f"cindergrid-{application_id}"
    ).path


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(
        spark.sparkContext.applicationId, _shared_folder(spark)
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or on application exit."""
    return f"{_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so they do not accumulate across repeated runs."""
    folder = TemporaryFolder(spark, _current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def outside_any_scope() -> Iterator[None]:
    """Keep the scratch tables created in this block until the application exits."""
    token = _scope_folder.set(None)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: ``out_dir`` if given, otherwise a scratch folder."""
    return str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "output")


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write the rows to a scratch table and read it back for reuse. ``options`` are passed to the Parquet writer."""
    path = scratch_path(rows.sparkSession, label)
    if has_small_input(rows):
        # With many shuffle partitions, file creation would dominate the write time of a small table.
        rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label, options), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, label, n_rows=count("*"))
    return table, metrics["n_rows"]
