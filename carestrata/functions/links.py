"""SQL expression builders for parsing FHIR references.

A reference is ``urn:uuid:<id>`` for a resource in the same bundle, ``<Type>?identifier=<system>|<value>`` for
reference data (practitioners, organizations, locations), or ``#name`` for a contained resource.
"""

from __future__ import annotations

from carestrata.functions.documents import text
from carestrata.functions.sql import is_in

# Resource types that reference the patient in "patient"; all others use "subject".
_TYPES_WITH_PATIENT_FIELD = (
    "Immunization",
    "Claim",
    "ExplanationOfBenefit",
    "AllergyIntolerance",
    "Device",
    "SupplyDelivery",
)

# Encounter reference paths for resource types that do not use the default "encounter" field.
_VISIT_PATHS = {
    "Claim": "item[0].encounter[0]",
    "ExplanationOfBenefit": "item[0].encounter[0]",
    "DocumentReference": "context.encounter[0]",
    "MedicationAdministration": "context",
}


def reference_at(path: str) -> str:
    """Extract the reference string at `path`."""
    return text(f"{path}.reference")


def target(reference: str) -> str:
    """Extract the target id from a ``urn:uuid:`` reference. Other references are returned unchanged."""
    return f"replace({reference}, 'urn:uuid:', '')"


def search_key(reference: str) -> str:
    """Extract the identifier value from a conditional reference, or an empty string if it has no '|'."""
    return f"split_part({reference}, '|', 2)"


def patient_id_for_type(resource_type: str) -> str:
    """Extract the patient id from a resource of the given type."""
    return target(
        reference_at(
            "patient" if resource_type in _TYPES_WITH_PATIENT_FIELD else "subject"
        )
    )


def patient_id_for_any_type() -> str:
    """Extract the patient id, choosing the reference field from each row's resource_type."""
    return target(
        f"if({is_in('resource_type', _TYPES_WITH_PATIENT_FIELD)}, {reference_at('patient')}, {reference_at('subject')})"
    )


def encounter_id_for_type(resource_type: str) -> str:
    """Extract the encounter id from a resource of the given type."""
    return target(reference_at(_VISIT_PATHS.get(resource_type, "encounter")))
