"""Landing jobs that run on the listings and files in a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.landing.drift import find_drift, compute_fingerprints
from carestrata.landing.plan import (
    LANDED,
    parse_file_listing,
    batch_progress,
    plan_batches,
    with_landing_state,
)
from carestrata.session import checkpoint
from carestrata.sources.feed import Feed
from carestrata.sources.store import save


def landing_batch_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the source listing into five batches and write the plan to `output`."""
    plan = plan_batches(
        parse_file_listing(Feed(spark, data_dir).table("source_listing"))
    )
    return save(plan, "landing_plan", output)


def landing_batch_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report copy progress for each batch and write the list of pending files to `output`."""
    feed = Feed(spark, data_dir)
    plan = plan_batches(parse_file_listing(feed.table("source_listing")))
    states = checkpoint(with_landing_state(plan, feed.table("landed_listing")))
    save(states.filter(f"state <> '{LANDED}'"), "files_to_copy", output)
    return batch_progress(states)


def landing_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files that were later overwritten, deleted or renamed, and files not yet loaded."""
    feed = Feed(spark, data_dir)
    loaded = checkpoint(compute_fingerprints(feed.table("bundle_files")))
    return find_drift(loaded, compute_fingerprints(feed.table("landing_changes")))
