"""Detailed data quality audits that complement the publication gate's aggregate checks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.links import (
    patient_id_for_any_type,
    search_key,
    encounter_id_for_type,
)
from carestrata.functions.sql import (
    case_when,
    explode_rows,
    is_in,
    literal,
    named_struct,
    translate,
)
from carestrata.operators.nested_links import nested_links
from carestrata.operators.records import (
    REFERENCE_TYPES,
    TYPED_TYPES,
    VISIT_RECORD_TYPES,
    of_type,
    records,
)
from carestrata.operators.relational import (
    aggregate,
    extend,
    lookup_unskewed,
    project,
    create_local_df,
    union_all,
)
from carestrata.quality import quarantine, rules
from carestrata.quality.gate import SILVER_TABLE_BY_TYPE
from carestrata.session import scratch_table
from carestrata.silver.typed import TYPED_TABLES

# Expected resource types that are stored as is and not flattened during publication.
SECOND_WAVE_TYPES = (
    "DiagnosticReport",
    "ExplanationOfBenefit",
    "DocumentReference",
    "CarePlan",
    "CareTeam",
    "AllergyIntolerance",
    "Device",
    "SupplyDelivery",
    "ImagingStudy",
    "Medication",
    "MedicationAdministration",
    "Provenance",
    "PractitionerRole",
)

UNBALANCED = "by_identifier + by_id + not_found <> links"

_HANDLING = (
    f"CASE WHEN {is_in('resource_type', TYPED_TYPES)} THEN 'typed'"
    f" WHEN {is_in('resource_type', SECOND_WAVE_TYPES)} THEN 'later' ELSE 'unknown' END"
)
_UNJOINED_TYPES = ("Patient", *VISIT_RECORD_TYPES)
_LOCATION_SEARCH = "Location?identifier="


class LinkReconciliationError(RuntimeError):
    """Raised when resolved and quarantined links do not sum to the total link count."""


def rule_results(tables: Datasets) -> list[rules.RuleResult]:
    """Evaluate the row-level rules of all silver tables without writing the tables."""
    standalone_tables = (
        "silver_entries",
        "silver_encounter",
        "silver_observation_component",
    )
    flag_dfs = [
        project(tables[name], table=literal(name), **rules.violations(name))
        for name in standalone_tables
    ]
    flag_dfs += [
        _flag_rule_violations(tables, group)
        for group in (_UNJOINED_TYPES, REFERENCE_TYPES)
    ]
    flags = union_all(flag_dfs)
    count_exprs = {
        name: f"count_if({name})" for name in flags.columns if name != "table"
    }
    counts = {name: {} for name in (*standalone_tables, *SILVER_TABLE_BY_TYPE.values())}
    counts |= {
        row.table: row.asDict()
        for row in aggregate(flags, "table", rows="count(*)", **count_exprs).collect()
    }
    return rules.evaluate_rules(counts)


def _flag_rule_violations(
    tables: Datasets, resource_types: tuple[str, ...]
) -> DataFrame:
    """Return one row per record of the given types, with its `table` and a violation flag for each rule."""
    conditions_by_rule: dict[str, dict[str, str]] = {}
    required_columns: set[str] = set()
    for resource_type in resource_types:
        for name, condition in rules.violations(
            SILVER_TABLE_BY_TYPE[resource_type]
        ).items():
            conditions_by_rule.setdefault(name, {})[resource_type] = condition
            required_columns |= TYPED_TABLES[resource_type].fields.keys() & re.findall(
                r"\w+", condition
            )
    return project(
        tables.stacked(resource_types, *sorted(required_columns)),
        table=translate("resource_type", SILVER_TABLE_BY_TYPE),
        **{
            name: case_when("resource_type", by_type)
            for name, by_type in conditions_by_rule.items()
        },
    )


def link_balance(tables: Datasets) -> DataFrame:
    """Count the links resolved by identifier, resolved by id and unresolved for each link field.

    Raises `LinkReconciliationError` unless the row-level quarantine count equals the number of unresolved links.
    """
    links = scratch_table(quarantine.reference_links(tables), "reference-links")
    keys = quarantine.reference_keys(tables)
    outcomes = scratch_table(
        count_link_outcomes(
            links, keys, quarantine.broken_reference_links(links, keys)
        ),
        "link-balance",
    )
    if mismatches := outcomes.filter(UNBALANCED).collect():
        raise LinkReconciliationError(
            f"Found and quarantined links do not add up: {mismatches}"
        )
    return outcomes


def count_link_outcomes(
    links: DataFrame, keys: DataFrame, issues: DataFrame
) -> DataFrame:
    """For each link field, count all `links`, those that match `keys`, and those quarantined in `issues`."""
    group_keys = ("resource_type", "field")
    link_counts = aggregate(
        extend(links, asked=search_key("link")),
        *group_keys,
        "sought",
        "asked",
        n="count(*)",
    )
    match_counts = project(
        lookup_unskewed(link_counts, keys, type="sought", key="asked"),
        *group_keys,
        records="n",
        links="if(asked IS NOT NULL, n, 0)",
        by_id="if(NOT by_identifier, n, 0)",
        by_identifier="if(by_identifier, n, 0)",
    )
    quarantined = project(issues, *group_keys, not_found="1")
    field_rows = [
        {"resource_type": link.resource_type, "field": link.field}
        for link in quarantine.LINK_FIELDS
    ]
    all_fields = create_local_df(
        links.sparkSession, field_rows, "resource_type string, field string"
    )
    count_columns = ("records", "links", "by_identifier", "by_id", "not_found")
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_columns}
    return aggregate(
        union_all([match_counts, quarantined, all_fields]), *group_keys, **sum_exprs
    )


def ambiguous_keys(tables: Datasets) -> DataFrame:
    """Find join keys shared by multiple reference rows on the same `route`, and count the links that use each.

    The route is 'identifier', or 'id' for locations, which are also looked up by id. A duplicate key fans out
    every encounter that joins to it, so check here when the gate reports more typed rows than records. One id
    across multiple rows is a duplicate record; multiple ids indicate a real conflict.
    """
    keys = extend(
        quarantine.explode_reference_keys(tables),
        link_key="key",
        route="if(is_identifier, 'identifier', 'id')",
    )
    agg_exprs = {
        "holders": "count(*)",
        "ids": "count(DISTINCT resource_id)",
        "last_file": "max(file_name)",
    }
    duplicate_keys = aggregate(
        keys, "resource_type", "link_key", "route", **agg_exprs
    ).filter("holders > 1")
    links = project(
        quarantine.reference_links(tables),
        resource_type="sought",
        link_key=search_key("link"),
    )
    link_counts = aggregate(links, "resource_type", "link_key", links="count(*)")
    return duplicate_keys.join(
        link_counts, ["resource_type", "link_key"], "left"
    ).fillna(0, ["links"])


def location_routes(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Summarize, per resource type, how location links at any nesting depth resolve against `reference_keys`."""
    links = nested_links(entries, "resource_type", containing=_LOCATION_SEARCH)
    location_links = project(
        links.filter(f"startswith(link, '{_LOCATION_SEARCH}')"),
        "resource_type",
        asked=search_key("link"),
    )
    link_counts = aggregate(location_links, "resource_type", "asked", n="count(*)")
    return aggregate(
        lookup_unskewed(link_counts, keys.filter("type = 'Location'"), key="asked"),
        "resource_type",
        links="sum(n)",
        by_identifier="sum(if(by_identifier, n, 0))",
        by_id="sum(if(NOT by_identifier, n, 0))",
        kind_of_place="sum(if(NOT by_identifier AND kind_of_place, n, 0))",
        not_found="sum(if(by_identifier IS NULL, n, 0))",
        unknown_keys="count_if(by_identifier IS NULL)",
    )


def record_accounting(tables: Datasets) -> DataFrame:
    """Report how each resource type is handled, and compare its record count with its typed table's row count."""
    combined = union_all(
        [
            project(tables["silver_entries"], "resource_type", is_entry="true"),
            project(tables.stacked(_UNJOINED_TYPES), "resource_type", is_entry="false"),
            project(tables.stacked(REFERENCE_TYPES), "resource_type", is_entry="false"),
            project(
                tables["silver_encounter"],
                resource_type="'Encounter'",
                is_entry="false",
            ),
        ]
    )
    counts = aggregate(
        combined,
        "resource_type",
        records="count_if(is_entry)",
        flattened="count_if(NOT is_entry)",
    )
    return project(
        extend(counts, handling=_HANDLING),
        "resource_type",
        "handling",
        "records",
        typed_rows="if(handling = 'typed', flattened, NULL)",
        difference="if(handling = 'typed', flattened - records, NULL)",
    )


def unknown_records(entries: DataFrame) -> DataFrame:
    """Return the entries whose resource type is missing or unrecognized."""
    return entries.filter(
        f"resource_type IS NULL OR NOT {is_in('resource_type', TYPED_TYPES + SECOND_WAVE_TYPES)}"
    )


def file_patients(entries: DataFrame) -> DataFrame:
    """Return each file's patient and the number of its records that reference a different patient.

    Records are first counted per file and patient id, with each Patient record adding a marker row for its own id.
    This puts the count for the file's patient in the same aggregation, avoiding a join or a second pass.
    """
    patient_refs = project(
        records(entries),
        "file_name",
        "entry_index",
        named=patient_id_for_any_type(),
        is_patient="resource_type <=> 'Patient'",
        own_id="if(resource_type = 'Patient', resource_id, NULL)",
    ).distinct()
    unpivot_expr = explode_rows(
        named_struct(person="named", vouches="false"),
        named_struct(person="own_id", vouches="true"),
    )
    per_patient = aggregate(
        patient_refs.selectExpr("file_name", "is_patient", unpivot_expr).filter(
            "is_patient OR NOT vouches"
        ),
        "file_name",
        "person",
        naming="count_if(NOT vouches)",
        vouching="count_if(vouches)",
    )
    file_patient_expr = "if(vouching > 0, person, NULL)"
    linked_count_expr = "sum(if(person IS NOT NULL, naming, 0))"
    per_file = aggregate(
        per_patient,
        "file_name",
        patient_id=f"max({file_patient_expr})",
        records="sum(naming)",
        patient_records="sum(vouching)",
        linked_records=linked_count_expr,
        foreign_records=f"{linked_count_expr} - coalesce(max_by(naming, {file_patient_expr}), 0)",
    )
    return extend(per_file, sound="patient_records = 1 AND foreign_records = 0")


def unpaired_visits(entries: DataFrame) -> DataFrame:
    """Find encounters without exactly one clinical note and one explanation of benefit.

    Also includes encounter ids that these documents reference but that have no Encounter record.
    """
    document_types = ("DocumentReference", "ExplanationOfBenefit")
    encounter_id = case_when(
        "resource_type",
        {doc_type: encounter_id_for_type(doc_type) for doc_type in document_types},
    )
    documents = project(
        records(entries, *document_types),
        "resource_type",
        encounter_id=encounter_id,
        document="resource_id",
    )
    encounters = project(
        of_type(entries, "Encounter"), "resource_type", encounter_id="resource_id"
    )
    combined = union_all([documents, encounters]).filter("encounter_id IS NOT NULL")
    per_encounter = aggregate(
        aggregate(
            combined, "encounter_id", "resource_type", "document", copies="count(*)"
        ),
        "encounter_id",
        encounters="sum(if(resource_type = 'Encounter', copies, 0))",
        notes="count(document) FILTER (WHERE resource_type = 'DocumentReference')",
        statements="count(document) FILTER (WHERE resource_type = 'ExplanationOfBenefit')",
    )
    return per_encounter.filter("encounters = 0 OR notes <> 1 OR statements <> 1")
