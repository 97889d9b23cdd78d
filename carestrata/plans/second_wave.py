"""Build typed tables for the record types that the main pipeline does not flatten, and validate their links."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from carestrata.functions.links import search_key
from carestrata.functions.sql import literal
from carestrata.operators.nested_links import link_lists
from carestrata.operators.records import REFERENCE_TYPES, of_type
from carestrata.operators.relational import (
    aggregate,
    lookup,
    explode_with_index,
    project,
    union_all,
)
from carestrata.quality.audits import SECOND_WAVE_TYPES
from carestrata.quality.quarantine import MISSING_RECORD, MISSING_REFERENCE
from carestrata.session import run_in_parallel, scratch_table
from carestrata.silver import supporting
from carestrata.silver.supporting import ENTRY_KEY, MINOR_TYPES
from carestrata.sources.store import TableStore, Version

LINKS = "checked_links"
QUARANTINE = "link_quarantine"
BALANCE = "balance"
TABLE_BY_TYPE = {
    "ExplanationOfBenefit": "silver_benefit_statement",
    "DocumentReference": "silver_clinical_note",
    "DiagnosticReport": "silver_report_result",
    "Medication": "silver_medication",
    "Provenance": "silver_provenance",
    "PractitionerRole": "silver_practitioner_role",
    **{name: minor.table for name, minor in MINOR_TYPES.items()},
}

_ROLE = "PractitionerRole"
_RECORD_COLUMNS = (*ENTRY_KEY, "resource_type", "resource_id")
_TARGET_TYPE_PATTERN = literal(f"^({'|'.join(REFERENCE_TYPES)})[?/]")
_IS_RECONCILED = (
    "records = typed_records AND inside_links = inside_found + inside_quarantined"
    " AND reference_links = by_identifier + by_id + reference_quarantined"
)


class TableReconciliationError(RuntimeError):
    """Raised when record or link counts in the written tables do not match the source."""


def build(
    entries: DataFrame, reference_entries: DataFrame, store: TableStore
) -> Version:
    """Atomically publish one table per type in `SECOND_WAVE_TYPES`, plus `LINKS`, `QUARANTINE` and `BALANCE`.

    Records with broken links stay in their tables. Nothing is published if record or link counts fail to reconcile.
    """
    spark, draft = store.spark, store.draft()
    sources = {
        False: of_type(entries, *(name for name in SECOND_WAVE_TYPES if name != _ROLE))
    }
    sources[True] = of_type(reference_entries, _ROLE)
    link_dfs = (
        project(link_lists(df, *_RECORD_COLUMNS), "*", is_role=str(is_role))
        for is_role, df in sources.items()
    )
    records, minor_records = run_in_parallel(
        spark,
        lambda task: task(),
        [
            lambda: scratch_table(union_all(link_dfs).distinct(), "later-links"),
            lambda: supporting.minor_by_type(entries),
        ],
    )
    links = _links_to_check(records)
    builders: dict[str, Callable[[], DataFrame]] = {
        LINKS: lambda: _resolve_links(links, entries, reference_entries),
        "ExplanationOfBenefit": lambda: supporting.benefit_statements(entries),
        "DocumentReference": lambda: supporting.clinical_notes(entries),
        "DiagnosticReport": lambda: supporting.report_results(entries),
        "Medication": lambda: supporting.medications(entries),
        "Provenance": lambda: supporting.provenance(entries),
        _ROLE: lambda: supporting.practitioner_roles(reference_entries),
        **{name: partial(of_type, minor_records, name) for name in MINOR_TYPES},
    }
    run_in_parallel(
        spark,
        lambda name: draft.replace(TABLE_BY_TYPE.get(name, name), builders[name]()),
        builders,
    )
    draft.replace(QUARANTINE, _unresolved_link_issues(draft[LINKS]))
    draft.replace(BALANCE, _reconcile_counts(records, links, draft))
    if mismatches := draft[BALANCE].filter(f"NOT ({_IS_RECONCILED})").collect():
        raise TableReconciliationError(f"Records or links do not add up: {mismatches}")
    return draft.commit()


def _links_to_check(records: DataFrame) -> DataFrame:
    """Return in-file links (where `sought` is null) and links to reference data."""
    exploded = explode_with_index(records, "links", "link_index", "link").drop("links")
    links = project(
        exploded,
        "*",
        sought=f"nullif(regexp_extract(link, {_TARGET_TYPE_PATTERN}, 1), '')",
    )
    return links.filter("startswith(link, 'urn:uuid:') OR sought IS NOT NULL")


def _resolve_links(
    links: DataFrame, entries: DataFrame, reference_entries: DataFrame
) -> DataFrame:
    """Return each link with its `target_id` and match method (`route`); both are null for unresolved links."""
    columns = (*_RECORD_COLUMNS, "link_index", "link", "sought", "target_id")
    targets = supporting.reference_targets(reference_entries)
    reference_links = lookup(
        links.filter("sought IS NOT NULL"),
        targets,
        type="sought",
        key=search_key("link"),
    )
    results = [
        project(
            reference_links,
            *columns,
            route="CASE by_identifier WHEN true THEN 'identifier' WHEN false THEN 'id' END",
        )
    ]
    for source, source_filter in (
        (entries, "NOT is_role"),
        (reference_entries, "is_role"),
    ):
        in_file_links = links.filter(f"sought IS NULL AND {source_filter}")
        resolved = supporting.resolve_in_file_link(
            in_file_links, "link", source, target_id="resource_id"
        )
        results.append(project(resolved, *columns, route="if(found, 'address', NULL)"))
    return union_all(results)


def _unresolved_link_issues(links: DataFrame) -> DataFrame:
    return project(
        links.filter("route IS NULL"),
        f"if(sought IS NULL, '{MISSING_RECORD}', '{MISSING_REFERENCE}') AS rule_id",
        *_RECORD_COLUMNS,
        original_value="link",
        reason="coalesce(concat('No ', sought, ' with this key in the reference data'), 'No such record in the file')",
    )


def _reconcile_counts(
    records: DataFrame, links: DataFrame, written: Version
) -> DataFrame:
    """Return source record and link counts alongside the counts in the `written` tables, per resource type."""

    def tag_typed_records(resource_type: str) -> DataFrame:
        df = written[TABLE_BY_TYPE[resource_type]]
        # Reports have one row per result, so count only the first.
        df = (
            df.filter("coalesce(result_index, 0) = 0")
            if resource_type == "DiagnosticReport"
            else df
        )
        return project(
            df, resource_type=literal(resource_type), counts_as="'typed_records'"
        )

    all_types_expr = f"explode(array({', '.join(map(literal, SECOND_WAVE_TYPES))}))"
    link_metric = "if(sought IS NULL, 'inside_links', 'reference_links')"
    resolved_metric = "if(route = 'address', 'inside_found', concat('by_', route))"
    quarantine_metric = f"if(rule_id = '{MISSING_RECORD}', 'inside_quarantined', 'reference_quarantined')"
    tagged_dfs = [
        project(
            records.sparkSession.range(1, numPartitions=1), resource_type=all_types_expr
        ),
        project(records, "resource_type", counts_as="'records'"),
        project(links, "resource_type", counts_as=link_metric),
        project(written[LINKS], "resource_type", counts_as=resolved_metric),
        project(written[QUARANTINE], "resource_type", counts_as=quarantine_metric),
        *map(tag_typed_records, SECOND_WAVE_TYPES),
    ]
    metrics = (
        "records typed_records inside_links inside_found inside_quarantined"
        " reference_links by_identifier by_id reference_quarantined"
    ).split()
    counts = {metric: f"count_if(counts_as = '{metric}')" for metric in metrics}
    return aggregate(union_all(tagged_dfs), "resource_type", **counts)
