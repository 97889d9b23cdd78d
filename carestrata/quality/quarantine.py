"""Data quality checks that build the quarantine table: one row per issue, with the original value and a reason.

The quarantine only reports issues. Affected records are not removed from their typed tables.

New files can resolve a reference but never invalidate one. Incremental updates therefore validate new records
and recheck only the references in the previous quarantine (`EARLIER`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.links import search_key
from carestrata.functions.sql import (
    NULL_TEXT,
    case_when,
    explode_rows,
    literal,
    named_struct,
    translate,
)
from carestrata.functions.text import sha256
from carestrata.operators.records import (
    REFERENCE_TYPES,
    VISIT_RECORD_TYPES,
    of_type,
    records,
)
from carestrata.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_all,
)
from carestrata.silver.entries import PATIENT_HEADERS
from carestrata.silver.typed import merge_field_expressions

# Values of the quarantine table's rule_id column.
MISSING_RECORD = "Q2"
MISSING_REFERENCE = "Q3"
MISSING_FIELD = "Q4"

# Dataset names for the previous quarantine and the checked_fields rows added since that update.
# If there is no previous quarantine, all rows are treated as unchecked.
EARLIER = "earlier_quarantine"
UNCHECKED = "unchecked_fields"


@dataclass(frozen=True)
class LinkField:
    """A foreign key in a typed table that should resolve to a reference data record of type `sought`."""

    resource_type: str
    field: str
    sought: str

    @property
    def column(self) -> str:
        return f"{self.field}_link"


@dataclass(frozen=True)
class RequiredField:
    """A column of a typed table that must not be null, reported under the name `field`."""

    resource_type: str
    column: str
    field: str
    reason: str


LINK_FIELDS = (
    LinkField("Encounter", "practitioner", "Practitioner"),
    LinkField("Encounter", "organization", "Organization"),
    LinkField("Encounter", "location", "Location"),
    LinkField("Procedure", "location", "Location"),
    LinkField("Immunization", "location", "Location"),
    LinkField("MedicationRequest", "requester", "Practitioner"),
    LinkField("Claim", "provider", "Organization"),
)

REQUIRED_FIELDS = (
    RequiredField(
        "Patient", "birth_date", "birth_date", "Birth date missing or not a valid date"
    ),
    RequiredField(
        "Encounter",
        "start_at",
        "start_at",
        "Visit start missing or not a valid timestamp",
    ),
    RequiredField(
        "Observation",
        "value_type",
        "value",
        "Observation has none of the four known value shapes",
    ),
)

# Fields that are useful for analysis but not required for publication; see `stricter_checks`.
RECOMMENDED_FIELDS = (
    RequiredField("Patient", "gender", "gender", "Gender missing"),
    RequiredField("Observation", "code", "code", "Observation has no code"),
)

_CHECKED_FIELDS = LINK_FIELDS + REQUIRED_FIELDS + RECOMMENDED_FIELDS
CHECKED_COLUMNS = (
    "patient_id",
    "encounter_id",
    *dict.fromkeys(field.column for field in _CHECKED_FIELDS),
)
KEY_COLUMNS = ("npi", "link_key", "mode")
_CHECKED_TYPES = ("Patient", "Encounter", *VISIT_RECORD_TYPES)
_ENTRY_COLUMNS = ("resource_type", "resource_id", "file_name", "entry_index")

# Quarantine reason for an unresolved reference, keyed by target resource type.
NOT_FOUND_REASONS = {
    "Practitioner": "No practitioner with this NPI in the reference file",
    "Organization": "No organization with this identifier in the reference file",
    "Location": "No location with this identifier in the reference file",
    "Encounter": "Visit id not found among this dataset's encounters",
    "Patient": "Patient id not found among this dataset's patients",
}


def checked_fields(tables: Datasets) -> DataFrame:
    """Select `CHECKED_COLUMNS` and source entry metadata for all typed patient-related records."""
    records_df = records(tables.entries_of(*_CHECKED_TYPES))
    return project(
        records_df,
        *_ENTRY_COLUMNS,
        **merge_field_expressions(_CHECKED_TYPES, CHECKED_COLUMNS),
    )


def explode_reference_keys(tables: Datasets) -> DataFrame:
    """Explode each reference record into one row per join `key`: its identifier and, for a location, its id."""
    keys_expr = explode_rows(
        named_struct(key="coalesce(npi, link_key)", is_identifier="true"),
        named_struct(
            key="if(resource_type = 'Location', resource_id, NULL)",
            is_identifier="false",
        ),
    )
    return project(
        tables.stacked(REFERENCE_TYPES, *KEY_COLUMNS), "*", keys_expr
    ).filter("key IS NOT NULL")


def reference_keys(tables: Datasets) -> DataFrame:
    """Return one row per (type, key) that a search reference can resolve to.

    `by_identifier` is false if the key matches only a location id. `kind_of_place` is true if the key is
    the id of a location with mode 'kind', which represents a class of locations.
    """
    return aggregate(
        extend(explode_reference_keys(tables), type="resource_type"),
        "type",
        "key",
        by_identifier="bool_or(is_identifier)",
        kind_of_place="bool_or(NOT is_identifier AND mode <=> 'kind')",
    )


def reference_links(tables: Datasets, of: str = "checked_fields") -> DataFrame:
    """Unpivot each record's `LINK_FIELDS` into rows with `field`, `sought` and a nullable `link`."""
    structs_by_type: dict[str, list[str]] = {}
    for link in LINK_FIELDS:
        link_struct = named_struct(
            field=literal(link.field), sought=literal(link.sought), link=link.column
        )
        structs_by_type.setdefault(link.resource_type, []).append(link_struct)
    links_expr = case_when(
        "resource_type",
        {
            name: f"array({', '.join(structs)})"
            for name, structs in structs_by_type.items()
        },
    )
    return of_type(tables[of], *structs_by_type).selectExpr(
        *_ENTRY_COLUMNS, "patient_id", f"inline({links_expr})"
    )


def broken_reference_links(links: DataFrame, keys: DataFrame) -> DataFrame:
    """Return issues for `reference_links` rows that have no match in `reference_keys`."""
    unmatched_df = lookup(
        links.filter("link IS NOT NULL"),
        keys,
        "left_anti",
        type="sought",
        key=search_key("link"),
    )
    return _to_issue_rows(
        unmatched_df,
        MISSING_REFERENCE,
        "field",
        "link",
        translate("sought", NOT_FOUND_REASONS),
    )


def broken_record_links(tables: Datasets) -> DataFrame:
    """Return issues for records with an unknown encounter and encounters with a null or unknown patient."""
    links = extend(
        of_type(tables[UNCHECKED], "Encounter", *VISIT_RECORD_TYPES),
        sought="if(resource_type = 'Encounter', 'Patient', 'Encounter')",
        link="if(resource_type = 'Encounter', patient_id, encounter_id)",
    )
    links = _with_quarantined_links(
        tables, links.filter("sought = 'Patient' OR link IS NOT NULL"), MISSING_RECORD
    )
    return _orphan_link_issues(tables, links, "Encounter", "Patient")


def missing_fields(
    tables: Datasets, required: tuple[RequiredField, ...] = REQUIRED_FIELDS
) -> DataFrame:
    """Return issues for required fields that are missing or failed type conversion."""
    checks = (
        named_struct(
            field=literal(spec.field),
            reason=literal(spec.reason),
            missing=f"resource_type = '{spec.resource_type}' AND {spec.column} IS NULL",
        )
        for spec in required
    )
    resource_types = list(dict.fromkeys(spec.resource_type for spec in required))
    checked_df = project(
        of_type(tables[UNCHECKED], *resource_types),
        *_ENTRY_COLUMNS,
        explode_rows(*checks),
        patient_id="if(resource_type = 'Patient', resource_id, patient_id)",
    )
    return _to_issue_rows(
        checked_df.filter("missing"), MISSING_FIELD, "field", NULL_TEXT, "reason"
    )


def unresolved_references(tables: Datasets) -> DataFrame:
    """Return issues for references to practitioners, organizations and locations not in the reference data."""
    links = _with_quarantined_links(
        tables, reference_links(tables, UNCHECKED), MISSING_REFERENCE
    )
    return broken_reference_links(links, reference_keys(tables))


def all_missing_fields(tables: Datasets) -> DataFrame:
    """Union new `missing_fields` issues with previous ones, which later files cannot resolve."""
    return union_all([missing_fields(tables), *_previous_issues(tables, MISSING_FIELD)])


CHECKS = (unresolved_references, broken_record_links, all_missing_fields)


def all_issues(tables: Datasets) -> DataFrame:
    """Build the quarantine table from the results of all `CHECKS`."""
    return union_all(check(tables) for check in CHECKS)


def stricter_checks(tables: Datasets) -> DataFrame:
    """Return issues beyond `all_issues`: clinical records without a known patient, and null `RECOMMENDED_FIELDS`."""
    links = extend(
        of_type(tables["checked_fields"], *VISIT_RECORD_TYPES),
        sought="'Patient'",
        link="patient_id",
    )
    return _orphan_link_issues(tables, links, "Patient").unionByName(
        missing_fields(tables, RECOMMENDED_FIELDS)
    )


def summarize(issues: DataFrame) -> DataFrame:
    """Count issues and affected files by rule, resource type, field and reason to help prioritize cleanup."""
    group_columns = ("rule_id", "resource_type", "field", "reason")
    return aggregate(
        issues, *group_columns, issues="count(*)", files="count(DISTINCT file_name)"
    )


def bad_files(bundles: DataFrame) -> DataFrame:
    """Return files that would fail a run, each with its first validation error and raw content."""
    counts_df = extend(
        bundles,
        records="bigint(coalesce(record_count, 0))",
        patients=f"bigint(coalesce(array_size({PATIENT_HEADERS}), 0))",
    )
    problem_expr = (
        "CASE WHEN NOT is_json THEN 'not_json' WHEN NOT bundle_resource_type <=> 'Bundle' THEN 'not_a_bundle'"
        " WHEN bundle_type = 'transaction' AND records > 0 AND patients <> 1 THEN 'not_one_patient' END"
    )
    return counts_df.selectExpr(
        "file_name",
        "delivery",
        f"{problem_expr} AS problem",
        "file_size",
        "records",
        "patients",
        "content",
    ).filter("problem IS NOT NULL")


def duplicate_ids(entries: DataFrame) -> DataFrame:
    """Find duplicate ids within each resource type; `versions` distinguishes exact duplicates from conflicts.

    A first pass over key hashes finds candidate duplicates, so the distinct counts run only on those rows.
    """
    hashed_df = extend(entries, key_hash="xxhash64(resource_type, resource_id)")
    candidates_df = aggregate(hashed_df, "key_hash", n="count(*)").filter("n > 1")
    digests_df = extend(
        hashed_df, digest=f"coalesce(unhex({sha256('resource')}), X'')"
    ).drop("resource")
    return aggregate(
        lookup(digests_df, candidates_df, "left_semi", key_hash="key_hash"),
        "resource_type",
        "resource_id",
        copies="count(*)",
        files="count(DISTINCT file_name)",
        versions="count(DISTINCT digest)",
        first_file="min(file_name)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
    ).filter("copies > 1")


def _previous_issues(tables: Datasets, rule_id: str) -> list[DataFrame]:
    return (
        [tables[EARLIER].filter(f"rule_id = '{rule_id}'")]
        if tables.is_given(EARLIER)
        else []
    )


def _with_quarantined_links(
    tables: Datasets, links: DataFrame, rule_id: str
) -> DataFrame:
    """Union `links` with the references previously quarantined under `rule_id`."""
    target_type = translate(
        "reason", {reason: name for name, reason in NOT_FOUND_REASONS.items()}
    )
    columns = (*_ENTRY_COLUMNS, "patient_id", "field", "original_value AS link")
    return union_all(
        [
            links,
            *(
                project(issues, *columns, sought=target_type)
                for issues in _previous_issues(tables, rule_id)
            ),
        ]
    )


def _orphan_link_issues(
    tables: Datasets, links: DataFrame, *target_types: str
) -> DataFrame:
    target_ids_df = project(
        tables.entries_of(*target_types), type="resource_type", id="resource_id"
    ).distinct()
    unmatched_df = lookup(links, target_ids_df, "left_anti", type="sought", id="link")
    return _to_issue_rows(
        unmatched_df,
        MISSING_RECORD,
        "lower(sought)",
        "link",
        translate("sought", NOT_FOUND_REASONS),
    )


def _to_issue_rows(
    invalid_df: DataFrame, rule_id: str, field: str, original_value: str, reason: str
) -> DataFrame:
    return project(
        invalid_df,
        f"'{rule_id}' AS rule_id",
        "resource_type",
        "resource_id",
        "patient_id",
        field=field,
        original_value=original_value,
        reason=reason,
        file_name="file_name",
        entry_index="entry_index",
    )
