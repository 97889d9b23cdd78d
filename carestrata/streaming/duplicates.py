"""Flag files that duplicate records from an earlier file, such as a renamed or corrected copy.

Each file (`holder`) has one fingerprint (`mark`) per record and one for its full content. The earliest file with
a fingerprint, by (delivery, file_name), is its first occurrence, and all others are duplicates. Both are tracked
in append-only tables. If an earlier file arrives late, the previous first occurrence becomes a duplicate.
Only the files affected by such a change are re-evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.sql import named_struct
from carestrata.functions.text import sha256
from carestrata.operators.relational import (
    aggregate,
    lookup,
    explode_with_index,
    project,
)
from carestrata.session import checkpoint
from carestrata.silver.entries import RECORD_HEADERS, parse_bundles
from carestrata.sources.store import PendingVersion, Version
from carestrata.streaming.revisions import get_latest_revisions, upsert_rows

FIRST_HOLDERS = "first_holders"
REPEATS = "repeats"
FLAGGED = "flagged_files"

# A record fingerprint is its type and ID, with the type length-prefixed to avoid collisions. Content uses a hash.
_RECORD_FINGERPRINT = (
    "concat(length(head.resourceType), ':', head.resourceType, head.id)"
)
_IS_RECORD_FINGERPRINT = "contains(mark, ':')"


def flag_repeats(files: DataFrame, draft: PendingVersion) -> None:
    """Flag duplicates by comparing the fingerprints of new files with each other and with all previous ones."""
    candidates = checkpoint(
        project(_extract_fingerprints(files), "mark", "holder", is_new="true")
    )
    if FIRST_HOLDERS in draft:
        stored_matches = draft[FIRST_HOLDERS].join(
            candidates.select("mark").distinct(), "mark", "left_semi"
        )
        earliest_stored = aggregate(stored_matches, "mark", holder="min(holder)")
        candidates = candidates.union(
            checkpoint(project(earliest_stored, "*", is_new="false"))
        )

    agg_exprs = {
        "first_holder": "min(holder)",
        "is_new": "min_by(is_new, holder)",
        "holders": "count(*)",
    }
    first_occurrences = checkpoint(
        aggregate(candidates, "mark", **agg_exprs, was_held="NOT bool_and(is_new)")
    )
    duplicate_fingerprints = first_occurrences.filter("holders > 1").select(
        "mark", "first_holder"
    )
    matched_candidates = lookup(
        candidates.drop("is_new"), duplicate_fingerprints, "inner", mark="mark"
    )
    previous = draft.store.latest()
    draft.append(REPEATS, matched_candidates.filter("holder <> first_holder"))
    draft.append(
        FIRST_HOLDERS,
        project(first_occurrences.filter("is_new"), "mark", holder="first_holder"),
    )

    duplicates = new_duplicates = draft.added_since(previous)[REPEATS]
    if FIRST_HOLDERS in previous:
        reassigned = first_occurrences.filter("is_new AND was_held").select("mark")
        if not reassigned.isEmpty():
            duplicates = _get_duplicates_in_affected_files(
                draft[REPEATS], new_duplicates, reassigned
            )
    upsert_rows(draft, FLAGGED, _summarize_duplicates_by_file(duplicates))


def get_files_with_duplicates(version: Version) -> DataFrame:
    """Return every file that duplicates records from an earlier file."""
    return get_latest_revisions(version[FLAGGED], "file_name")


def _get_duplicates_in_affected_files(
    duplicates: DataFrame, new_duplicates: DataFrame, reassigned: DataFrame
) -> DataFrame:
    """Return all duplicates in files that have a new duplicate or a `reassigned` fingerprint.

    A fingerprint is reassigned when its first occurrence changes. Each row carries the current first occurrence.
    """
    affected_files = (
        new_duplicates.unionByName(
            lookup(duplicates, reassigned, "left_semi", mark="mark")
        )
        .select("holder")
        .distinct()
    )
    affected_duplicates = (
        duplicates.join(affected_files, "holder", "left_semi")
        .select("mark", "holder")
        .distinct()
    )
    matches = lookup(
        duplicates,
        affected_duplicates.select("mark").distinct(),
        "left_semi",
        mark="mark",
    )
    return lookup(
        affected_duplicates,
        aggregate(matches, "mark", first_holder="min(first_holder)"),
        mark="mark",
    )


def _extract_fingerprints(files: DataFrame) -> DataFrame:
    parsed_files = project(
        parse_bundles(files),
        "delivery",
        "file_name",
        text_mark=sha256("content"),
        record_marks=f"array_distinct(array_compact(transform({RECORD_HEADERS}, head -> {_RECORD_FINGERPRINT})))",
    )
    file_struct = named_struct(
        delivery="delivery",
        file_name="file_name",
        records="bigint(array_size(record_marks))",
    )
    fingerprints = project(
        parsed_files, holder=file_struct, marks="array_append(record_marks, text_mark)"
    )
    return explode_with_index(fingerprints, "marks", "place", "mark")


def _summarize_duplicates_by_file(duplicates: DataFrame) -> DataFrame:
    file_stats = aggregate(
        duplicates.distinct(),
        "holder",
        repeated_records=f"count_if({_IS_RECORD_FINGERPRINT})",
        first_seen=f"min(first_holder) FILTER (WHERE {_IS_RECORD_FINGERPRINT})",
        same_content=f"bool_or(NOT {_IS_RECORD_FINGERPRINT})",
    )
    return project(
        file_stats.filter("repeated_records > 0"),
        "holder.file_name",
        "holder.delivery",
        "holder.records",
        "repeated_records",
        first_seen_in="first_seen.file_name",
        same_content="same_content",
    )
