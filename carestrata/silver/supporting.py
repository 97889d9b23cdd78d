"""Typed tables for the supporting resource types: benefit statements, notes, reports, care plans, devices, etc.

Rows are keyed by file_name and entry_index. Exact duplicates of an entry are removed after flattening,
so deduplication compares a few narrow columns rather than whole records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from carestrata.functions.documents import array_length, number, text, time, value
from carestrata.functions.links import (
    reference_at,
    patient_id_for_type,
    patient_id_for_any_type,
    target,
    encounter_id_for_type,
)
from carestrata.functions.sql import case_when, explode_rows, named_struct
from carestrata.functions.text import decode_base64, decode_utf8
from carestrata.functions.times import parse_iso_timestamp
from carestrata.operators.records import REFERENCE_TYPES, of_type, records
from carestrata.operators.relational import (
    LOAD_ORDER,
    aggregate,
    extend,
    latest,
    lookup,
    project,
)
from carestrata.session import run_in_parallel, scratch_table
from carestrata.silver.typed import CLAIM, MEDICATION_REQUEST, first_code, quantity
from carestrata.sources.store import TableStore, Version

ENTRY_KEY = ("file_name", "entry_index")


class MinorType(NamedTuple):
    """Spec for a minor clinical resource type: its table name and the JSON paths of its subject and timestamp."""

    table: str
    subject: str | None
    time: str


MINOR_TYPES = {
    "CarePlan": MinorType("silver_care_plan", "category[0].text", "period.start"),
    "CareTeam": MinorType("silver_care_team", None, "period.start"),
    "AllergyIntolerance": MinorType("silver_allergy", "code.text", "recordedDate"),
    "Device": MinorType("silver_device", "type.text", "manufactureDate"),
    "SupplyDelivery": MinorType(
        "silver_supply", "suppliedItem.itemCodeableConcept.text", "occurrenceDateTime"
    ),
    "ImagingStudy": MinorType(
        "silver_imaging_study", "procedureCode[0].text", "started"
    ),
    "MedicationAdministration": MinorType(
        "silver_dose", "medicationCodeableConcept.text", "effectiveDateTime"
    ),
}


def resolve_in_file_link(
    rows: DataFrame, link_expr: str, targets: DataFrame, **fields: str
) -> DataFrame:
    """Join each row to the latest record it references in `targets` within the same file; add `found` and `fields`."""
    keyed_df = project(targets, *LOAD_ORDER, "full_url", in_file="file_name", **fields)
    latest_df = project(
        latest(keyed_df, "in_file", "full_url"),
        "in_file",
        "full_url",
        "true AS found",
        *fields,
    )
    return extend(
        lookup(rows, latest_df, in_file="file_name", full_url=link_expr),
        found="found IS NOT NULL",
    )


def benefit_statements(entries: DataFrame) -> DataFrame:
    """Flatten ExplanationOfBenefit records and join each to the latest version of its claim."""
    statements_df = project(
        records(entries, "ExplanationOfBenefit"),
        *ENTRY_KEY,
        statement_id="resource_id",
        patient_id=patient_id_for_type("ExplanationOfBenefit"),
        encounter_id=encounter_id_for_type("ExplanationOfBenefit"),
        claim_id=target(reference_at("claim")),
        insurer=text("insurer.display"),
        created_at=time("created"),
        stated_usd=number("total[0].amount.value"),
        paid_usd=number("payment.amount.value"),
    ).distinct()
    claims_df = project(
        records(entries, "Claim"),
        *LOAD_ORDER,
        "resource_id",
        total=CLAIM.fields["total_amount"],
    )
    latest_df = project(
        latest(claims_df, "resource_id"),
        "resource_id",
        claim_found="true",
        claimed_usd="total",
    )
    return extend(
        lookup(statements_df, latest_df, resource_id="claim_id"),
        claim_found="claim_found IS NOT NULL",
    )


def clinical_notes(entries: DataFrame) -> DataFrame:
    """Decode the full text of each encounter's note. Notes that fail to decode are kept with a null note_text."""
    notes_df = project(
        records(entries, "DocumentReference"),
        *ENTRY_KEY,
        note_id="resource_id",
        patient_id=patient_id_for_type("DocumentReference"),
        encounter_id=encounter_id_for_type("DocumentReference"),
        status=text("status"),
        written_at=time("date"),
        content_type=text("content[0].attachment.contentType"),
        data=decode_base64(text("content[0].attachment.data")),
    ).distinct()
    return extend(
        notes_df, note_text=decode_utf8("data"), note_bytes="bigint(length(data))"
    ).drop("data")


def report_results(entries: DataFrame) -> DataFrame:
    """Explode diagnostic report results and join each to its observation. A report with no results keeps one row."""
    reports_df = project(
        records(entries, "DiagnosticReport"),
        *ENTRY_KEY,
        report_id="resource_id",
        patient_id=patient_id_for_type("DiagnosticReport"),
        report_text=text("code.text"),
        effective_at=time("effectiveDateTime"),
        links=value("result", "array<struct<reference:string>>") + ".reference",
    ).distinct()
    results_df = reports_df.selectExpr(
        "*", "posexplode_outer(links) AS (result_index, result_link)"
    ).select(
        *ENTRY_KEY,
        "result_index",
        "report_id",
        "patient_id",
        "report_text",
        "effective_at",
        "result_link",
    )
    observations_df = records(entries, "Observation")
    return resolve_in_file_link(
        results_df,
        "result_link",
        observations_df,
        code=first_code("code"),
        **quantity(),
    )


def minor_records(entries: DataFrame) -> DataFrame:
    """Flatten all `MINOR_TYPES` records to a common schema: patient, encounter, status, subject and timestamp."""
    subject_exprs = {
        name: text(spec.subject) for name, spec in MINOR_TYPES.items() if spec.subject
    }
    time_exprs = {name: text(spec.time) for name, spec in MINOR_TYPES.items()}
    return project(
        records(entries, *MINOR_TYPES),
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        patient_id=patient_id_for_any_type(),
        encounter_id=case_when(
            "resource_type", {name: encounter_id_for_type(name) for name in MINOR_TYPES}
        ),
        status=case_when(
            "resource_type",
            {"AllergyIntolerance": first_code("clinicalStatus")},
            text("status"),
        ),
        subject_text=case_when("resource_type", subject_exprs),
        occurred_at=parse_iso_timestamp(case_when("resource_type", time_exprs)),
    ).distinct()


def minor_by_type(entries: DataFrame) -> DataFrame:
    """Materialize `minor_records` in a single scan, partitioned by resource type to allow partition pruning."""
    flattened_df = minor_records(entries)
    return scratch_table(flattened_df, "minor-records", ["resource_type"]).select(
        *flattened_df.columns
    )


def store_minor_records(entries: DataFrame, store: TableStore) -> Version:
    """Commit one table for each of the `MINOR_TYPES`."""
    df, draft = minor_by_type(entries), store.draft()
    run_in_parallel(
        store.spark,
        lambda name: draft.replace(MINOR_TYPES[name].table, of_type(df, name)),
        MINOR_TYPES,
    )
    return draft.commit()


def medications(entries: DataFrame) -> DataFrame:
    """Flatten Medication records, which prescriptions reference."""
    fields = {
        "status": text("status"),
        "rx_code": first_code("code"),
        "medicine": text("code.text"),
    }
    return project(
        records(entries, "Medication"),
        *ENTRY_KEY,
        medication_id="resource_id",
        **fields,
    ).distinct()


def provenance(entries: DataFrame) -> DataFrame:
    """Flatten Provenance records to their author, organization, recorded timestamp and target count."""
    return project(
        records(entries, "Provenance"),
        *ENTRY_KEY,
        provenance_id="resource_id",
        recorded_at=time("recorded"),
        targets=array_length("target"),
        author_link=reference_at("agent[0].who"),
        organization_link=reference_at("agent[0].onBehalfOf"),
    ).distinct()


def reference_targets(reference_entries: DataFrame) -> DataFrame:
    """Build a lookup table from (`type`, `key`) to the latest record's `target_id` and a `by_identifier` flag.

    Locations are also keyed by id, but a match on identifier takes precedence.
    """
    keys_expr = explode_rows(
        named_struct(key=text("identifier[0].value"), by_identifier="true"),
        named_struct(
            key="if(resource_type = 'Location', resource_id, NULL)",
            by_identifier="false",
        ),
    )
    aliases = {"type": "resource_type", "target_id": "resource_id"}
    candidates_df = project(
        records(reference_entries, *REFERENCE_TYPES), *LOAD_ORDER, keys_expr, **aliases
    )
    best_match_expr = f"max(struct(by_identifier, {', '.join(LOAD_ORDER)}, target_id))"
    best_match_df = aggregate(
        candidates_df.filter("key IS NOT NULL"), "type", "key", best=best_match_expr
    )
    return best_match_df.select("type", "key", "best.target_id", "best.by_identifier")


def practitioner_roles(reference_entries: DataFrame) -> DataFrame:
    """Resolve each role's practitioner, organization and location. Lookup keys are unique, so joins do not fan out."""
    roles_df = project(
        records(reference_entries, "PractitionerRole"),
        *ENTRY_KEY,
        role_id="resource_id",
        role_code=first_code("code[0]"),
        role_text=text("code[0].text"),
        npi=text("practitioner.identifier.value"),
        organization_key=text("organization.identifier.value"),
        location_key=text("location[0].identifier.value"),
    ).distinct()
    targets_df = scratch_table(
        reference_targets(reference_entries), "reference-targets"
    )
    for ref_type, join_key in zip(
        REFERENCE_TYPES, ("npi", "organization_key", "location_key")
    ):
        lookup_df = project(
            targets_df.filter(f"type = '{ref_type}'"),
            "key",
            **{f"{ref_type.lower()}_id": "target_id"},
        )
        roles_df = lookup(roles_df, lookup_df, key=join_key)
    return roles_df


def prescriptions(entries: DataFrame) -> DataFrame:
    """Extract the patient, medication and load order columns from each MedicationRequest entry."""
    fields = {
        name: MEDICATION_REQUEST.fields[name]
        for name in ("patient_id", "rx_code", "rx_text", "medication_link")
    }
    return project(
        records(entries, "MedicationRequest"),
        *LOAD_ORDER,
        medication_request_id="resource_id",
        **fields,
    )


def prescribed_drugs(
    entries: DataFrame, requests_df: DataFrame | None = None
) -> DataFrame:
    """Resolve drugs for `requests_df` (default: all prescriptions) by inline code, else by Medication reference."""
    requests_df = (
        prescriptions(entries).distinct() if requests_df is None else requests_df
    )
    medication_fields = {
        "linked_code": first_code("code"),
        "linked_text": text("code.text"),
    }
    return project(
        resolve_in_file_link(
            requests_df,
            "medication_link",
            records(entries, "Medication"),
            **medication_fields,
        ),
        *ENTRY_KEY,
        "medication_request_id",
        "patient_id",
        route=(
            "CASE WHEN rx_code IS NOT NULL THEN 'direct' WHEN found THEN 'linked'"
            " WHEN medication_link IS NOT NULL THEN 'broken_link' ELSE 'none' END"
        ),
        rx_code="coalesce(rx_code, linked_code)",
        medicine="if(rx_code IS NULL AND found, linked_text, rx_text)",
    )
