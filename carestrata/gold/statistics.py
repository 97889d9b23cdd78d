"""Ingestion volume and timing statistics for the data quality page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.times import truncate_to_minute
from carestrata.operators.relational import aggregate, extend

_VOLUME_AGGREGATES = {
    "files": "count(*)",
    "records": "sum(record_count)",
    "megabytes": "double(round(CAST(sum(file_size) AS DECIMAL(20)) / 1000000, 1))",
}


def count_records_by_type(entries: DataFrame) -> DataFrame:
    """Count records and distinct files per resource type."""
    return aggregate(
        entries, "resource_type", records="count(*)", files="count(DISTINCT file_name)"
    )


def compute_load_statistics(bundles: DataFrame) -> DataFrame:
    """Aggregate file count, record count and megabytes per load, with its start time truncated to the minute."""
    return aggregate(
        bundles,
        "load_number",
        loaded_at=truncate_to_minute("min(ingest_ts)"),
        **_VOLUME_AGGREGATES,
    )


def compute_landing_statistics(bundles: DataFrame) -> DataFrame:
    """Aggregate file count, record count and megabytes by the minute the files landed."""
    return aggregate(
        extend(bundles, landed_at=truncate_to_minute("modified_at")),
        "landed_at",
        **_VOLUME_AGGREGATES,
    )
