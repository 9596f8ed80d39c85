"""Shared working directory for intermediate results and outputs with no explicit path."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitlore.sources.files import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Embeddings dominate the output but neither repeat nor get filtered on, so skip their dictionary
# encoding and statistics. Set the codec explicitly, since an externally created session may
# default to a weaker one.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#embedding.list.element": "false",
    "parquet.column.statistics.enabled#embedding.list.element": "false",
}

_scoped_temp_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, where executors share the driver's disk. Local
    sessions fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="visitlore-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str, within: str | None = None) -> str:
    """Return a unique path under ``within``, or under the shared directory by default."""
    within = within or f"{get_shared_dir(spark).rstrip('/')}/visitlore"
    return f"{within}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` to a temporary directory that is deleted when the block exits.

    This prevents long-running streams from filling the shared directory.
    """
    temp_dir = Folder(spark, make_unique_path(spark, "batch"))
    token = _scoped_temp_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        temp_dir.remove("")


def materialize(df: DataFrame, label: str, **file_options) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    The result is computed once, survives executor loss, and gives the planner an accurate size.
    """
    path = make_unique_path(df.sparkSession, label, within=_scoped_temp_dir.get())
    df.write.options(**PARQUET_OPTIONS | file_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized_df, observation.get.get("rows", 0)


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], Any]]) -> list:
    """Run independent steps in threads so their Spark jobs overlap, and return their results."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in targets]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], Any]) -> Iterator[Future]:
    """Run a step in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        yield (
            future := pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
        )
    future.result()
