"""Filter and parse records.

An *entries* DataFrame has one row per record, with the columns file_name, entry_index, full_url,
resource_type, resource_id, loaded_at and resource. The resource may be a JSON string or VARIANT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from carestrata.functions.documents import parse_wrapped_json, unwrap_json
from carestrata.functions.sql import is_in, literal
from carestrata.operators.relational import extend, project

REFERENCE_TYPES = ("Practitioner", "Organization", "Location")
VISIT_RECORD_TYPES = (
    "Condition",
    "Procedure",
    "Immunization",
    "MedicationRequest",
    "Observation",
    "Claim",
)
TYPED_TYPES = ("Patient", "Encounter", *VISIT_RECORD_TYPES, *REFERENCE_TYPES)

# Partition column for stored entries. Partitioning by the raw type would let dirty data determine directory names.
RECORD_GROUP = "record_group"
RECORD_GROUP_SQL = f"if({is_in('resource_type', TYPED_TYPES)}, resource_type, 'other')"


def with_parsed_json(df: DataFrame, json_text: str, output_col: str) -> DataFrame:
    """Parse `json_text` into the VARIANT column `output_col`, which is null for invalid JSON.

    Parsing is wrapped in a single-row generator. With a plain projection, predicate pushdown would inline
    it into every filter, parsing each row once per condition.
    """
    parsed_df = project(
        df, "*", _frame=f"explode(array({parse_wrapped_json(json_text)}))"
    )
    return extend(parsed_df, **{output_col: unwrap_json("_frame")}).drop("_frame")


def of_type(entries: DataFrame, *resource_types: str) -> DataFrame:
    """Filter entries by resource type without parsing them, using partition pruning for stored entries."""
    predicate = is_in("resource_type", resource_types)
    if RECORD_GROUP in entries.columns:
        groups = {name if name in TYPED_TYPES else "other" for name in resource_types}
        predicate += f" AND {is_in(RECORD_GROUP, sorted(groups))}"
    return entries.filter(predicate)


def records(entries: DataFrame, *resource_types: str) -> DataFrame:
    """Return the entries of the given types (all types by default), with `resource` as VARIANT."""
    filtered_df = of_type(entries, *resource_types) if resource_types else entries
    return (
        filtered_df
        if is_parsed(entries)
        else with_parsed_json(filtered_df, "resource", "resource")
    )


def prefilter_by_text(
    entries: DataFrame, *substrings: str, unless: str = "false"
) -> DataFrame:
    """Drop entries that cannot contain any of `substrings`, even in escaped form, without parsing them.

    This is only an optimization: false positives may remain, so the caller must still apply an exact filter.
    Entries that match the `unless` predicate are always kept.
    """
    if is_parsed(entries):
        return entries
    return entries.filter(
        " OR ".join(
            [
                unless,
                *(
                    f"contains(resource, {literal(text)})"
                    for text in (*substrings, "\\")
                ),
            ]
        )
    )


def with_resource_as_json(entries: DataFrame) -> DataFrame:
    """Return the entries with `resource` as a JSON string."""
    return (
        extend(entries, resource="to_json(resource)") if is_parsed(entries) else entries
    )


def is_parsed(entries: DataFrame) -> bool:
    """Return whether `resource` is already a VARIANT column."""
    return isinstance(entries.schema["resource"].dataType, VariantType)
