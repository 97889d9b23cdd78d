"""Referential integrity profiling of the links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.documents import value
from carestrata.functions.sql import literal
from carestrata.operators.nested_links import nested_links
from carestrata.operators.records import REFERENCE_TYPES, records
from carestrata.operators.relational import aggregate, extend, lookup, project

# Report labels for the two standard link kinds.
IN_FILE_KIND = "urn:uuid (inside the bundle)"
SEARCH_KIND = "conditional (search, e.g. Practitioner?identifier=...)"

_BY_IDENTIFIER = "?identifier="
_SEARCH_LINK = rf"(?s)^(?:{'|'.join(REFERENCE_TYPES)})\?identifier=."

IDENTIFIERS = "array<struct<system:string,value:string>>"


def is_search_link(link: str) -> str:
    """Return a SQL predicate matching links to a practitioner, organization or location by identifier."""
    return f"{link} RLIKE {literal(_SEARCH_LINK)}"


def link_kinds(entries: DataFrame) -> DataFrame:
    """Count links per record type and kind, along with in-file links whose target is missing from the file."""
    is_in_file = "startswith(link, 'urn:uuid:')"
    kind = (
        f"CASE WHEN {is_in_file} THEN '{IN_FILE_KIND}' WHEN contains(link, '?') THEN '{SEARCH_KIND}'"
        " ELSE concat('other: ', substring_index(link, '/', 1)) END"
    )
    # Only in-file links need the file and target join keys; nulling them lets other links aggregate to a few rows.
    links = project(
        nested_links(entries, "file_name", "resource_type"),
        "resource_type",
        kind=kind,
        in_file=f"if({is_in_file}, file_name, NULL)",
        target=f"if({is_in_file}, link, NULL)",
    )
    link_counts = aggregate(
        links, "resource_type", "kind", "in_file", "target", n="count(*)"
    )
    target_urls = project(entries, "file_name", "full_url", found="true").distinct()
    return aggregate(
        lookup(link_counts, target_urls, file_name="in_file", full_url="target"),
        "resource_type",
        "kind",
        links="sum(n)",
        broken="sum(if(target IS NOT NULL AND found IS NULL, n, 0))",
    )


def search_links(entries: DataFrame, reference_entries: DataFrame) -> DataFrame:
    """Count the search links in `entries` that resolve to a reference record by identifier system and value."""
    links = nested_links(entries, containing=_BY_IDENTIFIER).filter(
        is_search_link("link")
    )
    targets = extend(
        records(reference_entries, *REFERENCE_TYPES),
        identifier=value("identifier", IDENTIFIERS),
    )
    return match_search_links(links, targets)


def match_search_links(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Join `links` to `targets` (resource_type, identifier) and count matched and unmatched links per target type."""
    join_key = f"concat(resource_type, '{_BY_IDENTIFIER}', system, '|', value)"
    target_keys = project(
        targets.selectExpr("resource_type", "inline(identifier)"),
        link=join_key,
        offered="true",
    )
    joined = aggregate(links, "link", n="count(*)").join(
        target_keys.distinct(), "link", "left"
    )
    return aggregate(
        extend(joined, target_type="substring_index(link, '?', 1)"),
        "target_type",
        links="sum(n)",
        found="sum(if(offered, n, 0))",
        not_found="sum(if(offered, 0, n))",
        distinct_targets_asked="count(*)",
    )
