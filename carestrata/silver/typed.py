"""Typed table definitions that map record fields to columns.

Each record of a given type produces exactly one row. Missing, malformed or uncastable fields become null and
are counted by the rules in `quality.rules`. Nothing here fails on or drops a record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carestrata.functions.documents import (
    array_elements,
    array_length,
    number,
    is_present,
    text,
    time,
)
from carestrata.functions.links import (
    reference_at,
    patient_id_for_type,
    search_key,
    encounter_id_for_type,
)
from carestrata.functions.sql import is_in
from carestrata.functions.times import parse_iso_timestamp, utc_date
from carestrata.operators.records import prefilter_by_text, of_type, records
from carestrata.operators.relational import explode_with_index, project


@dataclass(frozen=True)
class TypedTable:
    """Table definition for one resource type: its ID column, then `fields` (SQL expressions), then file_name."""

    name: str
    resource_type: str
    id_column: str
    description: str
    fields: Mapping[str, str]

    def flatten(self, entries: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Flatten `entries` into this table's rows, appending any `passthrough_columns`."""
        trailing_columns = {name: name for name in ("file_name", *passthrough_columns)}
        records_df = records(entries, self.resource_type)
        return project(
            records_df,
            **{self.id_column: "resource_id"},
            **self.fields,
            **trailing_columns,
        )


def first_code(concept_path: str, source_column: str = "resource") -> str:
    """Return a SQL expression for the code of a concept's first coding."""
    return text(f"{concept_path}.coding[0].code", source_column)


def _concept_fields(
    path: str, code_col: str = "code", text_col: str = "code_text"
) -> dict[str, str]:
    return {
        "code_system": text(f"{path}.coding[0].system"),
        code_col: first_code(path),
        text_col: text(f"{path}.text"),
    }


def _patient_and_visit_fields(resource_type: str) -> dict[str, str]:
    return {
        "patient_id": patient_id_for_type(resource_type),
        "encounter_id": encounter_id_for_type(resource_type),
    }


def _city_and_state_fields(address_path: str) -> dict[str, str]:
    return {
        "city": text(f"{address_path}.city"),
        "state": text(f"{address_path}.state"),
    }


def quantity(source_column: str = "resource") -> dict[str, str]:
    """Return SQL expressions for the numeric value and unit of an observation or one of its components."""
    return {
        "value_num": number("valueQuantity.value", source_column),
        "unit": text("valueQuantity.unit", source_column),
    }


# Observation value types in order of precedence: if several are present, the first is used.
VALUE_SHAPES = {
    "valueQuantity": "quantity",
    "component": "component",
    "valueCodeableConcept": "code",
    "valueString": "text",
}
_VALUE_TYPE = " ".join(
    f"WHEN {is_present(field)} THEN '{value_type}'"
    for field, value_type in VALUE_SHAPES.items()
)
_NAME_PARTS = ", ".join(
    text(f"name[0].{part}") for part in ("prefix[0]", "given[0]", "family")
)

PRACTITIONER = TypedTable(
    "silver_practitioner",
    "Practitioner",
    "practitioner_id",
    "Doctors, with the licence number that patient records search by.",
    {
        "npi": text("identifier[0].value"),
        "npi_system": text("identifier[0].system"),
        "display_name": f"concat_ws(' ', {_NAME_PARTS})",
        "gender": text("gender"),
        **_city_and_state_fields("address[0]"),
    },
)

ORGANIZATION = TypedTable(
    "silver_organization",
    "Organization",
    "organization_id",
    "Hospitals and clinics, with the identifier that links search by.",
    {
        "link_key": text("identifier[0].value"),
        "name": text("name"),
        "type_code": first_code("type[0]"),
        "type_text": text("type[0].text"),
        **_city_and_state_fields("address[0]"),
    },
)

LOCATION = TypedTable(
    "silver_location",
    "Location",
    "location_id",
    "Places of care, and kinds of place (such as the patient's home) that have no identifier.",
    {
        "link_key": text("identifier[0].value"),
        "mode": text("mode"),
        "physical_type": text("physicalType.coding[0].display"),
        "name": f"coalesce({text('name')}, {text('description')})",
        **_city_and_state_fields("address"),
        "postal_code": text("address.postalCode"),
        "latitude": number("position.latitude"),
        "longitude": number("position.longitude"),
        "organization_link_key": text("managingOrganization.identifier.value"),
    },
)

PATIENT = TypedTable(
    "silver_patient",
    "Patient",
    "patient_id",
    "Patients. Names, phone numbers and streets are left out on purpose.",
    {
        "gender": text("gender"),
        "birth_date": utc_date(time("birthDate")),
        "deceased_at": time("deceasedDateTime"),
        "is_deceased": is_present("deceasedDateTime"),
        "marital_status": first_code("maritalStatus"),
        **_city_and_state_fields("address[0]"),
        "postal_code": text("address[0].postalCode"),
    },
)

ENCOUNTER = TypedTable(
    "unresolved_encounter",
    "Encounter",
    "encounter_id",
    "Visits as their records state them, before their links are looked up in the reference data.",
    {
        "patient_id": patient_id_for_type("Encounter"),
        "status": text("status"),
        "class_code": text("class.code"),
        "type_code": first_code("type[0]"),
        "type_text": text("type[0].text"),
        "start_at": time("period.start"),
        "end_at": time("period.end"),
        "reason_code": first_code("reasonCode[0]"),
        "reason_text": text("reasonCode[0].coding[0].display"),
        "practitioner_link": reference_at("participant[0].individual"),
        "organization_link": reference_at("serviceProvider"),
        "location_link": reference_at("location[0].location"),
    },
)

CONDITION = TypedTable(
    "silver_condition",
    "Condition",
    "condition_id",
    "Diagnoses with their code, status and dates.",
    {
        **_patient_and_visit_fields("Condition"),
        "clinical_status": first_code("clinicalStatus"),
        "verification_status": first_code("verificationStatus"),
        **_concept_fields("code"),
        "onset_at": time("onsetDateTime"),
        "abatement_at": time("abatementDateTime"),
        "recorded_at": time("recordedDate"),
    },
)

PROCEDURE = TypedTable(
    "silver_procedure",
    "Procedure",
    "procedure_id",
    "Procedures with their code, period and location link.",
    {
        **_patient_and_visit_fields("Procedure"),
        "status": text("status"),
        **_concept_fields("code"),
        "performed_start": time("performedPeriod.start"),
        "performed_end": time("performedPeriod.end"),
        "location_link": reference_at("location"),
    },
)

IMMUNIZATION = TypedTable(
    "silver_immunization",
    "Immunization",
    "immunization_id",
    "Vaccines given.",
    {
        **_patient_and_visit_fields("Immunization"),
        "status": text("status"),
        **_concept_fields("vaccineCode", "vaccine_code", "vaccine_text"),
        "occurred_at": time("occurrenceDateTime"),
        "location_link": reference_at("location"),
    },
)

MEDICATION_REQUEST = TypedTable(
    "silver_medication_request",
    "MedicationRequest",
    "medication_request_id",
    "Prescriptions, with the drug as a code or as a link, and the prescriber's licence number.",
    {
        **_patient_and_visit_fields("MedicationRequest"),
        "status": text("status"),
        "intent": text("intent"),
        **_concept_fields("medicationCodeableConcept", "rx_code", "rx_text"),
        "medication_link": reference_at("medicationReference"),
        "authored_at": time("authoredOn"),
        "requester_link": reference_at("requester"),
        "requester_npi": search_key(reference_at("requester")),
    },
)

OBSERVATION = TypedTable(
    "silver_observation",
    "Observation",
    "observation_id",
    "Measurements, with the shape that each one's value has.",
    {
        **_patient_and_visit_fields("Observation"),
        "status": text("status"),
        "category": first_code("category[0]"),
        **_concept_fields("code"),
        "effective_at": time("effectiveDateTime"),
        "value_type": f"CASE {_VALUE_TYPE} END",
        **quantity(),
        "value_code": first_code("valueCodeableConcept"),
        "value_code_text": text("valueCodeableConcept.text"),
        "value_text": text("valueString"),
        "component_count": array_length("component"),
    },
)

CLAIM = TypedTable(
    "silver_claim",
    "Claim",
    "claim_id",
    "Bills, with the visit of their first line item.",
    {
        **_patient_and_visit_fields("Claim"),
        "status": text("status"),
        "claim_type": first_code("type"),
        "use": text("use"),
        "billable_start": time("billablePeriod.start"),
        "billable_end": time("billablePeriod.end"),
        "total_amount": number("total.value"),
        "currency": text("total.currency"),
        "line_items": array_length("item"),
        "provider_link": reference_at("provider"),
    },
)

TYPED_TABLES = {
    table.resource_type: table
    for table in (
        OBSERVATION,
        CLAIM,
        ENCOUNTER,
        PROCEDURE,
        CONDITION,
        MEDICATION_REQUEST,
        IMMUNIZATION,
        PATIENT,
        PRACTITIONER,
        ORGANIZATION,
        LOCATION,
    )
}


def observation_components(entries: DataFrame) -> DataFrame:
    """Return one row per observation component, such as systolic and diastolic blood pressure."""
    return project(
        _explode_observation_parts(
            prefilter_by_text(entries, "component"), array_elements("component")
        ),
        "observation_id",
        "patient_id",
        component_index="position",
        code=first_code("code", "piece"),
        code_text=text("code.text", "piece"),
        **quantity("piece"),
        value_code=first_code("valueCodeableConcept", "piece"),
        value_text=text("valueString", "piece"),
        effective_at=parse_iso_timestamp("effective"),
    )


def readings(entries: DataFrame) -> DataFrame:
    """Return observations and their components in one DataFrame, parsing each record only once."""
    return project(
        _explode_observation_parts(
            entries,
            f"array_prepend(coalesce({array_elements('component')}, array()), resource)",
        ),
        "patient_id",
        effective_at=parse_iso_timestamp("effective"),
        code=first_code("code", "piece"),
        **quantity("piece"),
        is_component="position > 0",
    )


def _explode_observation_parts(entries: DataFrame, parts_expr: str) -> DataFrame:
    """Explode `parts_expr` into one `piece` per row, carrying only the required fields of the parent observation."""
    observations = project(
        records(entries, "Observation"),
        observation_id="resource_id",
        patient_id=patient_id_for_type("Observation"),
        effective=text("effectiveDateTime"),
        pieces=parts_expr,
    )
    return explode_with_index(observations, "pieces", "position", "piece")


def flatten_resource_types(
    entries: DataFrame, resource_types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Extract the given `columns` of several typed tables in a single scan."""
    records_df = (
        records(entries, *resource_types)
        if columns
        else of_type(entries, *resource_types)
    )
    return project(
        records_df,
        "resource_type",
        "resource_id",
        "file_name",
        **merge_field_expressions(resource_types, columns),
    )


def merge_field_expressions(
    resource_types: Sequence[str], columns: Sequence[str]
) -> dict[str, str]:
    """Build a CASE expression on resource_type for each column. Types that lack the column yield null."""
    fields = {}
    for column in columns:
        types_by_expr: dict[str, list[str]] = {}
        for resource_type in resource_types:
            if column in TYPED_TABLES[resource_type].fields:
                types_by_expr.setdefault(
                    TYPED_TABLES[resource_type].fields[column], []
                ).append(resource_type)
        when_clauses = (
            f"WHEN {is_in('resource_type', types)} THEN {expr}"
            for expr, types in types_by_expr.items()
        )
        fields[column] = f"CASE {' '.join(when_clauses)} END"
    return fields
