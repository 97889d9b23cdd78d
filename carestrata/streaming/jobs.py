"""Incremental jobs over a feed directory. Rerunning a job with the same `output` resumes from its last commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore, Version
from carestrata.streaming import (
    claim_totals,
    duplicates,
    late_links,
    typed_tables,
    upsert,
)
from carestrata.streaming.runner import process_available

# Stream name -> (function that builds the streaming source from a feed, micro-batch handler).
STREAMS = {
    "typed_tables": (
        lambda feed: feed.stream("bundle_files"),
        typed_tables.append_records,
    ),
    "duplicate_loads": (
        lambda feed: feed.stream("bundle_files"),
        duplicates.flag_repeats,
    ),
    "current_records": (lambda feed: feed.stream("bundle_entries"), upsert.merge_load),
    "claim_totals": (
        lambda feed: claim_totals.extract_claim_versions(feed.stream("bundle_entries")),
        claim_totals.update_totals,
    ),
    "late_links": (
        lambda feed: late_links.build_arrival_stream(
            feed.stream("bundle_entries"), feed.stream("reference_entries")
        ),
        late_links.resolve,
    ),
}


def _run_stream_job(
    name: str, spark: SparkSession, data_dir: str, output: str | None
) -> Version:
    build_source, batch_handler = STREAMS[name]
    return process_available(
        build_source(Feed(spark, data_dir)), TableStore(spark, output), batch_handler
    )


def stream_late_reference_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return visits that arrived before their organization, marked as quarantined or resolved."""
    return late_links.get_late_linked_visits(
        _run_stream_job("late_links", spark, data_dir, output)
    )


def stream_duplicate_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return files that contain duplicates of records from an earlier file."""
    return duplicates.get_files_with_duplicates(
        _run_stream_job("duplicate_loads", spark, data_dir, output)
    )


def stream_claim_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return claim counts and amounts by year and type, using the latest version of each claim."""
    totals = _run_stream_job("claim_totals", spark, data_dir, output)[
        claim_totals.TOTALS
    ]
    return totals.select(*claim_totals.TOTAL_COLUMNS)


def upsert_corrected_records(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the feed's entries in up to `loads` commits and return the lineage of each record's current version."""
    table = upsert.CurrentRecords(spark, output)
    for batch in upsert.split_by_load_time(
        Feed(spark, data_dir).table("bundle_entries"), loads
    ):
        table.merge(batch)
    lineage_columns = (
        "file_name",
        "entry_index",
        "loaded_at",
        "first_loaded_at",
        "resource_sha256",
    )
    return table.read().select(*upsert.KEY, *lineage_columns)
