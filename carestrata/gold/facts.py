"""Fact tables for visits, conditions, treatments, vital signs and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.numbers import stable_sum
from carestrata.functions.sql import is_in, translate
from carestrata.functions.text import strip_trailing_tag
from carestrata.functions.times import minutes_between, utc_date, utc_year
from carestrata.gold import vocabulary
from carestrata.operators.relational import aggregate, lookup, project

# Resource types and typed-table columns read by all fact tables except vital signs.
INPUT_TYPES = (
    "Encounter",
    "Condition",
    "MedicationRequest",
    "Procedure",
    "Immunization",
    "Claim",
)
INPUT_COLUMNS = (
    *("patient_id", "encounter_id", "status", "code_text"),
    *("class_code", "type_text", "reason_text", "start_at", "end_at"),
    *("practitioner_link", "organization_link", "location_link"),
    *("clinical_status", "onset_at", "abatement_at"),
    *("rx_text", "authored_at", "performed_start", "vaccine_text", "occurred_at"),
    *("claim_type", "total_amount", "billable_start"),
)

CONDITION_NAME = strip_trailing_tag("code_text", vocabulary.CONDITION_TAGS)
PROCEDURE_NAME = strip_trailing_tag("code_text", vocabulary.PROCEDURE_TAGS)


def _date_columns(prefix: str, timestamp: str) -> dict[str, str]:
    return {
        f"{prefix}_date": utc_date(timestamp),
        f"{prefix}_year": utc_year(timestamp),
    }


def visits(encounters: DataFrame, **extra_columns: str) -> DataFrame:
    """Select visits with their class name, date and duration, followed by `extra_columns`."""
    return project(
        encounters,
        "encounter_id",
        "patient_id",
        "class_code",
        visit_class=translate(
            "class_code", vocabulary.VISIT_CLASSES, otherwise="class_code"
        ),
        visit_type="type_text",
        reason_text="reason_text",
        **_date_columns("visit", "start_at"),
        duration_minutes=minutes_between("start_at", "end_at"),
        **extra_columns,
    )


def with_visit_cost(visits_df: DataFrame, silver_claim: DataFrame) -> DataFrame:
    """Add claim_cost_usd, the sum of each visit's institutional claims; null if none has an amount."""
    visit_claims = silver_claim.filter(f"claim_type = '{vocabulary.VISIT_CLAIM_TYPE}'")
    costs = aggregate(
        visit_claims, "encounter_id", claim_cost_usd=stable_sum("total_amount")
    )
    return lookup(visits_df, costs, encounter_id="encounter_id")


def build_fact_visit(silver_encounter: DataFrame, silver_claim: DataFrame) -> DataFrame:
    """Build the visit fact table: `visits` with resolved references and claim costs."""
    reference_columns = (
        "organization_id",
        "practitioner_id",
        "location_id",
        "location_match",
    )
    return with_visit_cost(
        visits(silver_encounter, **{name: name for name in reference_columns}),
        silver_claim,
    )


def build_fact_condition(silver_condition: DataFrame) -> DataFrame:
    """Build the condition fact table with cleaned names.

    Findings (mostly employment, stress and social isolation) are classified separately from clinical conditions.
    """
    return project(
        silver_condition,
        "condition_id",
        "patient_id",
        condition_kind=f"if(endswith(code_text, '(finding)'), '{vocabulary.SOCIAL}', '{vocabulary.CLINICAL}')",
        condition=CONDITION_NAME,
        clinical_status="clinical_status",
        **_date_columns("onset", "onset_at"),
        is_ongoing="abatement_at IS NULL",
    )


def medications(silver_medication_request: DataFrame) -> DataFrame:
    """Build the medication fact table with medication name and prescription date."""
    id_columns = ("medication_request_id", "patient_id", "encounter_id")
    date_columns = _date_columns("prescribed", "authored_at")
    return project(
        silver_medication_request,
        *id_columns,
        "status",
        medicine="rx_text",
        **date_columns,
    )


def build_fact_procedure(silver_procedure: DataFrame) -> DataFrame:
    """Build the procedure fact table with cleaned name and date performed."""
    id_columns = ("procedure_id", "patient_id", "encounter_id")
    return project(
        silver_procedure,
        *id_columns,
        procedure=PROCEDURE_NAME,
        **_date_columns("performed", "performed_start"),
    )


def build_fact_immunization(silver_immunization: DataFrame) -> DataFrame:
    """Build the immunization fact table with vaccine name and administration date."""
    id_columns = ("immunization_id", "patient_id", "encounter_id")
    return project(
        silver_immunization,
        *id_columns,
        vaccine="vaccine_text",
        **_date_columns("vaccine", "occurred_at"),
    )


def build_fact_claim(silver_claim: DataFrame) -> DataFrame:
    """Build the claim fact table with claim type, amount and billing date."""
    id_columns = ("claim_id", "patient_id", "encounter_id")
    date_columns = _date_columns("billed", "billable_start")
    return project(
        silver_claim,
        *id_columns,
        "claim_type",
        amount_usd="total_amount",
        **date_columns,
    )


def build_fact_vital(readings: DataFrame) -> DataFrame:
    """Build the vitals fact table from numeric readings of known measures. Components are limited to blood pressure."""
    is_blood_pressure = is_in("code", vocabulary.BLOOD_PRESSURE_CODES)
    is_known_measure = is_in("code", vocabulary.MEASURE_NAMES)
    return project(
        readings.filter(
            f"if(is_component, {is_blood_pressure}, {is_known_measure}) AND value_num IS NOT NULL"
        ),
        "patient_id",
        measure=translate("code", vocabulary.MEASURE_NAMES),
        measure_group=translate("code", vocabulary.MEASURE_GROUPS),
        value="value_num",
        unit="unit",
        **_date_columns("measured", "effective_at"),
    )
