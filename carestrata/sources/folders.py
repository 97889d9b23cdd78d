"""List, read and write flat folders of raw files, entirely on executors.

Spark's built-in file sources hold every file name in driver memory, and they skip, duplicate or fail on empty
files and many valid file names. Instead, this module stores the listing as a table and reads files by name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from carestrata import tasks
from carestrata.functions.sql import literal
from carestrata.operators.relational import project, create_local_df
from carestrata.session import scratch_folder, write_parquet
from carestrata.sources import feed
from carestrata.sources.paths import SharedPath

_LISTING_SCHEMA = "file_name string, file_size bigint, modified_at timestamp"
# The only non-data files are partial copies, Hadoop checksum files and the _SUCCESS marker.
_SIDECAR_FILE_PATTERN = r"(?s)^\.([0-9a-f]{32}\.partial|.+\.crc)\z"
_IS_AUXILIARY_FILE = f"file_name RLIKE {literal(_SIDECAR_FILE_PATTERN)} OR (file_name = '_SUCCESS' AND file_size = 0)"

# Minimum and maximum work per task, and the estimated cost of opening a file, all in bytes.
_MIN_TASK_BYTES = 8 << 20
_MAX_TASK_BYTES = 128 << 20
_OPENING_BYTES = 8 << 10


@dataclass(frozen=True)
class Listing:
    """A persisted listing of `count` data files in `folder`, excluding `skipped` auxiliary files."""

    spark: SparkSession
    folder: str
    stored_at: str
    count: int
    total_bytes: int
    skipped: int

    @classmethod
    def of(cls, files_df: DataFrame, folder: str) -> Listing:
        """Write `files_df` and collect its totals. Spark then knows its size and broadcasts it only if small."""
        path = scratch_folder(files_df.sparkSession, "listing")
        observation = Observation()
        metric_exprs = (
            f"count_if(NOT ({_IS_AUXILIARY_FILE})) AS count",
            f"coalesce(sum(if({_IS_AUXILIARY_FILE}, 0, file_size)), 0) AS total_bytes",
            f"count_if({_IS_AUXILIARY_FILE}) AS skipped",
        )
        write_parquet(files_df.observe(observation, *map(expr, metric_exprs)), path)
        return cls(files_df.sparkSession, folder, path, **observation.get)

    @property
    def files(self) -> DataFrame:
        """The file_name, file_size and modified_at of each data file."""
        return (
            self.spark.read.schema(_LISTING_SCHEMA)
            .parquet(self.stored_at)
            .filter(f"NOT ({_IS_AUXILIARY_FILE})")
        )

    def without(self, excluded_df: DataFrame) -> Listing:
        """Return a listing of the files whose file_name is not in `excluded_df`."""
        return Listing.of(
            self.files.join(excluded_df, "file_name", "left_anti"), self.folder
        )

    def read(self) -> DataFrame:
        """Read the file_name, modified_at and full content of every file."""
        return self._with_content(
            _repartition_files(self.files, self.count, self.total_bytes)
        )

    def stream(self) -> DataFrame:
        """Like `read`, but return a stream with micro-batches sized for this cluster."""
        files_per_batch = max(
            1, feed.batch_bytes(self.spark) * self.count // max(self.total_bytes, 1)
        )
        num_batches = max(1, ceil(self.count / files_per_batch))
        reader = self.spark.readStream.schema(_LISTING_SCHEMA)
        path = self.stored_at
        if num_batches > 1:
            reader = reader.option("maxFilesPerTrigger", 1)
            path = scratch_folder(self.spark, "micro-batches")
            write_parquet(self.files.repartition(num_batches), path)
        files_df = reader.parquet(path).filter(f"NOT ({_IS_AUXILIARY_FILE})")
        return self._with_content(
            _repartition_files(
                files_df, self.count // num_batches, self.total_bytes // num_batches
            )
        )

    def _with_content(self, files_df: DataFrame) -> DataFrame:
        read_task = partial(
            tasks.read_files, SharedPath(self.spark, self.folder).physical()
        )
        content_df = files_df.mapInArrow(
            read_task, f"{_LISTING_SCHEMA}, content binary"
        )
        return project(
            content_df, "file_name", "modified_at", content="string(content)"
        )


def list_folder(spark: SparkSession, folder: str, missing_ok: bool = False) -> Listing:
    """List a folder's current data files. One task pages through the names, then metadata is fetched in parallel."""
    path = SharedPath(spark, folder)
    if missing_ok and not path.exists():
        return Listing.of(create_local_df(spark, [], _LISTING_SCHEMA), folder)
    files_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(tasks.list_names, path.physical()), "file_name string"
    )
    return Listing.of(
        describe_files(files_df, folder).filter("file_size IS NOT NULL"), folder
    )


def describe_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Add file_size and modified_at for each file_name without listing the folder. Missing files get nulls."""
    spark = files_df.sparkSession
    path = SharedPath(spark, folder)
    if not path.exists():
        return project(
            files_df, "*", file_size="bigint(NULL)", modified_at="timestamp(NULL)"
        )
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    schema = f"{files_df.schema.toDDL()}, file_size bigint, micros bigint"
    metadata_df = repartitioned_df.mapInArrow(
        partial(tasks.describe_files, path.physical()), schema
    )
    return project(
        metadata_df,
        *files_df.columns,
        "file_size",
        modified_at="timestamp_micros(micros)",
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file_name, modified_at and full content of every data file in `folder`."""
    return list_folder(spark, folder).read()


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's content as a UTF-8 file named file_name, with modified_at as its modification time."""
    encoded_df = project(
        files_df,
        "file_name",
        content="binary(content)",
        micros="unix_micros(modified_at)",
    )
    _run_arrow_task(
        encoded_df,
        partial(tasks.write_files, _ensure_folder(files_df.sparkSession, folder)),
    )


def copy_files(
    files_df: DataFrame, source: str, target: str, num_files: int, total_bytes: int
) -> None:
    """Copy each file_name in `files_df` byte for byte. `num_files` and `total_bytes` determine the task count."""
    spark = files_df.sparkSession
    copy_task = partial(
        tasks.copy_files,
        SharedPath(spark, source).physical(),
        _ensure_folder(spark, target),
    )
    _run_arrow_task(
        _repartition_files(files_df.select("file_name"), num_files, total_bytes),
        copy_task,
    )


def _repartition_files(
    files_df: DataFrame, num_files: int, total_bytes: int
) -> DataFrame:
    cost_bytes = total_bytes + num_files * _OPENING_BYTES
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, cost_bytes // _MIN_TASK_BYTES), cost_bytes // _MAX_TASK_BYTES
    )
    return files_df.repartition(max(1, min(num_partitions, num_files)), "file_name")


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    path = SharedPath(spark, folder)
    path.make_folder()
    return path.physical()


def _run_arrow_task(df: DataFrame, task: partial) -> None:
    df.mapInArrow(task, "files bigint").write.format("noop").mode("append").save()
