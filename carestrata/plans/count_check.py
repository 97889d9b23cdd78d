"""Reconcile loaded record counts against source counts computed independently of the loader."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.operators.relational import aggregate, extend
from carestrata.silver.entries import parse_bundles, record_headers
from carestrata.sources.store import Version, save

PROFILE = "expected_counts"


def save_expected_counts(
    source_files: DataFrame, output: str | None = None
) -> DataFrame:
    """Count the source records by resource type and save the counts as a profile."""
    return save(
        _count_by_type(record_headers(parse_bundles(source_files)), "expected"),
        PROFILE,
        output,
    )


def compare_counts(
    expected_df: DataFrame, loaded_version: Version, table: str = "silver_entries"
) -> DataFrame:
    """Compare counts for each type in the profile or the loaded `table`, ordered by expected count descending."""
    joined_df = expected_df.join(
        _count_by_type(loaded_version[table], "actual"), "resource_type", "full_outer"
    )
    comparison_df = extend(
        joined_df, verdict="if(expected = actual, 'MATCH', 'DIFFERENT')"
    )
    return comparison_df.orderBy(
        comparison_df.expected.desc_nulls_last(), "resource_type"
    )


def _count_by_type(entries: DataFrame, count_col: str) -> DataFrame:
    return aggregate(
        entries.filter("resource_type IS NOT NULL"),
        "resource_type",
        **{count_col: "count(*)"},
    )
