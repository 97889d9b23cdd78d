"""Readers for the Parquet tables delivered by an upstream feed, each stored as ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.relational import repartition_small_scan
from carestrata.sources.paths import SharedPath

_ENTRIES_SCHEMA = (
    "file_name string, bundle_type string, entry_index int, full_url string, resource_type string,"
    " resource_id string, resource string, loaded_at timestamp"
)

SCHEMAS = {
    "bundle_files": "file_name string, delivery int, modified_at timestamp, content string",
    "landing_changes": "file_name string, changed_at timestamp, content string",
    "bundle_entries": _ENTRIES_SCHEMA,
    "reference_entries": _ENTRIES_SCHEMA,
    "source_listing": "path string, length bigint, modified_at timestamp",
    "landed_listing": "file_name string, file_size bigint, modified_at timestamp",
}

# Maximum micro-batch input per core, which limits how much is reprocessed after a restart.
BATCH_BYTES_PER_CORE = 512 << 20
# By default a file stream ignores files over a week older than the newest one, which would skip late deliveries.
_UNLIMITED_FILE_AGE = "365000d"


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit for this cluster, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class Feed:
    """Readers for the feed tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, including both existing files and files added later."""
        path = f"{self.folder}/{name}.parquet"
        if SharedPath(self.spark, path).is_file():
            # A file stream accepts a directory or a glob pattern, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.options(
            maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes(self.spark)
        )
        return reader.schema(SCHEMAS[name]).parquet(path)

    def files(self) -> DataFrame:
        """Read whole bundle files: file_name, delivery, modified_at, content."""
        return repartition_small_scan(self.table("bundle_files"), "file_name")

    def entries(self) -> DataFrame:
        """Read the patient file records, for jobs that parse them."""
        return repartition_small_scan(
            self.table("bundle_entries"), "file_name", "entry_index"
        )

    def reference_entries(self) -> DataFrame:
        """Read the reference file records: practitioners, organizations and locations."""
        return self.table("reference_entries")

    def all_entries(self) -> DataFrame:
        """Return the union of patient and reference records, for jobs that only count or compare them."""
        return self.table("bundle_entries").union(self.reference_entries())
