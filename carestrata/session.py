"""Utilities for Spark session setup, shared scratch storage and running independent jobs concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import VariantType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    # An update compiles several hundred generated classes; cache them for the next update.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Variant documents are read in full and usually only once, so shredding is not worth the cost.
_NO_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}
# Tables have at most a dozen partition values, so each task keeps one writer open per value to avoid a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Paths are only read after the write returns, so the _SUCCESS marker is unnecessary.
_NO_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Active overrides applied by `settings`: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("carestrata").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carestrata-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/carestrata/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this allows pruning and gives accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    write_parquet(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def counted_scratch_table(
    rows: DataFrame, label: str, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a `scratch_table` and the number of rows matching each condition, observed during the write."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        scratch_table(rows.observe(observation, *count_exprs), label),
        observation.get,
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write `rows` as Parquet to `path`, which must not already exist."""
    has_variant = any(isinstance(field.dataType, VariantType) for field in rows.schema)
    with settings(
        rows.sparkSession,
        (_NO_SHREDDING_CONF if has_variant else {})
        | (_CONCURRENT_WRITERS_CONF if partition_by else {}),
    ):
        rows.write.options(**_NO_SUCCESS_MARKER_CONF, **options).parquet(
            path, partitionBy=list(partition_by) or None
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration within a `with` block.

    Overrides are reference-counted across threads. The original value is restored only when the last block exits,
    because a job that was planned under one value can fail if it runs under another.
    """
    with _conf_overrides_lock:
        for key, value in values.items():
            ref_count, original = _conf_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            spark.conf.set(key, value)
            _conf_overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key in values:
                ref_count, original = _conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _conf_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
