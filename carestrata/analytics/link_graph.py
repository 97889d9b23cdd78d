"""Graph analysis of the links between records and between their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.operators.graph import connected_components, reachability
from carestrata.operators.nested_links import link_lists, link_paths
from carestrata.operators.relational import (
    aggregate,
    lookup,
    explode_with_index,
    project,
)
from carestrata.session import scratch_table
from carestrata.silver.supporting import ENTRY_KEY, resolve_in_file_link


def edges(entries: DataFrame) -> DataFrame:
    """Return one row per link at any depth of each distinct entry, with its path and in-file resolution result."""
    entry_links = link_paths(entries, *ENTRY_KEY, "resource_type").distinct()
    exploded_df = explode_with_index(entry_links, "links", "place", "edge")
    links = project(
        exploded_df, *ENTRY_KEY, "edge.path", "edge.link", source_type="resource_type"
    )
    resolved_links = resolve_in_file_link(
        links, "link", entries, target_type="resource_type"
    )
    return resolved_links.selectExpr(
        *ENTRY_KEY, "path", "source_type", "link", "found AS resolved", "target_type"
    )


def compute_statement_closure(entries: DataFrame) -> DataFrame:
    """Count the records transitively reachable from each ExplanationOfBenefit within its file."""
    nodes = project(
        link_lists(
            entries.filter("full_url IS NOT NULL"),
            "file_name",
            "full_url",
            "resource_type",
        ),
        graph="file_name",
        node="full_url",
        links="array_distinct(links)",
        is_start="resource_type <=> 'ExplanationOfBenefit'",
        visits="resource_type <=> 'Encounter'",
        conditions="resource_type <=> 'Condition'",
    )
    reachable_counts = reachability(nodes, ("visits", "conditions"))
    return reachable_counts.withColumnsRenamed(
        {"graph": "file_name", "node": "full_url"}
    )


def group_linked_files(entries: DataFrame) -> DataFrame:
    """Group files that share a record's full_url or reference each other into connected components.

    Each file that contains or references a URL gets an edge to the first file containing that record. This
    yields the same components as pairwise edges, with one edge per file instead of one per pair.
    """
    first_file_by_url = aggregate(entries, "full_url", holder="min(file_name)")
    url_expr = "explode_outer(array_append(links, full_url))"
    file_urls = project(
        link_lists(entries, "file_name", "full_url"), "file_name", address=url_expr
    ).distinct()
    file_edges = project(
        lookup(file_urls, first_file_by_url, "inner", full_url="address"),
        a="file_name",
        b="holder",
    )

    file_patients = project(
        entries,
        "file_name",
        patient_id="if(resource_type = 'Patient', resource_id, NULL)",
    ).distinct()
    joined_df = lookup(
        file_patients, connected_components(file_edges), node="file_name"
    )
    members = scratch_table(
        project(
            joined_df, *file_patients.columns, group_name="coalesce(root, file_name)"
        ),
        "file-groups",
    )
    agg_exprs = {
        "group_files": "count(DISTINCT file_name)",
        "group_patients": "count(DISTINCT patient_id)",
    }
    group_sizes = aggregate(members, "group_name", **agg_exprs)
    return lookup(
        members.select("file_name", "group_name").distinct(),
        group_sizes,
        group_name="group_name",
    )
