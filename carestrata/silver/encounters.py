"""Resolve each encounter's practitioner, organization and location against the reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.links import search_key
from carestrata.operators.relational import lookup, project


def resolve_links(
    encounters_df: DataFrame,
    practitioners_df: DataFrame,
    organizations_df: DataFrame,
    locations_df: DataFrame,
) -> DataFrame:
    """Add practitioner_id, organization_id, location_id and location_match to `encounters_df`.

    Locations are matched by identifier, falling back to id because home visits reference a location kind that
    has no identifier. Unmatched encounters are kept. Duplicate join keys in the reference data fan out the
    encounter instead of resolving to an arbitrary match, and the reconciliation check then reports it.
    """
    location_key = search_key("location_link")
    resolved_df = encounters_df
    for lookup_df, lookup_key, link_key in (
        (
            project(practitioners_df, "npi", "practitioner_id"),
            "npi",
            search_key("practitioner_link"),
        ),
        (
            project(organizations_df, "link_key", "organization_id"),
            "link_key",
            search_key("organization_link"),
        ),
        (
            project(locations_df, "link_key", by_identifier="location_id"),
            "link_key",
            location_key,
        ),
    ):
        resolved_df = lookup(resolved_df, lookup_df, **{lookup_key: link_key})
    fallback_df = project(
        locations_df, "location_id", by_id="location_id", unmatched="true"
    )
    resolved_df = lookup(
        resolved_df,
        fallback_df,
        location_id=location_key,
        unmatched="by_identifier IS NULL",
    )
    return project(
        resolved_df,
        *encounters_df.columns,
        "practitioner_id",
        "organization_id",
        location_id="coalesce(by_identifier, by_id)",
        location_match="CASE WHEN by_identifier IS NOT NULL THEN 'identifier' WHEN by_id IS NOT NULL THEN 'id' END",
    )
