"""Non-materialized views. Each reads prebuilt tables when available and falls back to raw entries.

A published warehouse has passed the quality gate, so its ids and join keys are unique. Raw entries may contain
duplicates, so patients and organizations are deduplicated to their latest record to avoid fan-out in visit joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.links import search_key
from carestrata.functions.sql import translate
from carestrata.functions.times import utc_year
from carestrata.gold import dimensions, facts
from carestrata.gold.vocabulary import MEASURE_NAMES, VISIT_CLAIM_TYPE
from carestrata.operators.relational import latest, project
from carestrata.silver import typed

_TREATMENT_KINDS = {
    "MedicationRequest": "medicine",
    "Procedure": "procedure",
    "Immunization": "vaccine",
}


def get_latest_records(
    tables: Datasets, table: typed.TypedTable, *columns: str, key: str | None = None
) -> DataFrame:
    """Select `key` and `columns` from the latest record per key. `key` defaults to the table's id column."""
    key = key or table.id_column
    versions = table.flatten(
        tables.entries_of(table.resource_type), "loaded_at", "entry_index"
    )
    return latest(
        versions.select(key, *columns, "loaded_at", "file_name", "entry_index"), key
    ).select(key, *columns)


def datasets_for_measures(tables: Datasets, *measures: str) -> Datasets:
    """Return the datasets for a job that reads only the given vital sign measures."""
    codes_by_name = {name: code for code, name in MEASURE_NAMES.items()}
    if unknown_measures := set(measures) - codes_by_name.keys():
        raise ValueError(
            f"Unknown measure {min(unknown_measures)!r}; choose one of {sorted(codes_by_name)}"
        )
    return tables.narrowed("Observation", *(codes_by_name[name] for name in measures))


def get_visit_claims(tables: Datasets) -> DataFrame:
    """Return the silver_claim rows that contribute to visit costs. The result may also include other claims."""
    return tables.narrowed("Claim", VISIT_CLAIM_TYPE)["silver_claim"]


def readings(tables: Datasets) -> DataFrame:
    """Return patient_id, effective_at, code, value_num, unit and is_component for all observations and components."""
    if not tables.is_given("silver_observation_component"):
        return typed.readings(tables["patient_entries"])
    columns = ("patient_id", "effective_at", "code", "value_num", "unit")
    observations = project(tables["silver_observation"], *columns, is_component="false")
    return observations.union(
        project(tables["silver_observation_component"], *columns, is_component="true")
    )


def patients(tables: Datasets) -> DataFrame:
    """Return the patient dimension with exactly one row per id."""
    if tables.is_given("gold_dim_patient"):
        return tables["gold_dim_patient"].filter("patient_id IS NOT NULL")
    columns = (
        "gender",
        "birth_date",
        "deceased_at",
        "is_deceased",
        "marital_status",
        "city",
    )
    return dimensions.patients(
        get_latest_records(tables, typed.PATIENT, *columns), tables.as_of
    )


def organization_names(tables: Datasets) -> DataFrame:
    """Return a lookup table from the organization_key in `visits` to the organization name."""
    if tables.is_given("gold_fact_encounter"):
        return project(
            tables["gold_dim_organization"],
            "organization",
            organization_key="organization_id",
        )
    organizations = get_latest_records(
        tables, typed.ORGANIZATION, "name", key="link_key"
    )
    return project(organizations, organization="name", organization_key="link_key")


def visits(tables: Datasets) -> DataFrame:
    """Return visit facts without computing costs, so reports that do not need them avoid scanning claims."""
    if tables.is_given("gold_fact_encounter"):
        return project(
            tables["gold_fact_encounter"], "*", organization_key="organization_id"
        )
    return facts.visits(
        tables["unresolved_encounter"], organization_key=search_key("organization_link")
    )


def costed_visits(tables: Datasets) -> DataFrame:
    """Return `visits` with the claim_cost_usd column."""
    if tables.is_given("gold_fact_encounter"):
        return tables["visits"]
    return facts.with_visit_cost(tables["visits"], get_visit_claims(tables))


def treatments(tables: Datasets) -> DataFrame:
    """Return patient_id, kind, name and year for every prescription, procedure and immunization."""
    name_columns = ("rx_text", "code_text", "vaccine_text")
    timestamp_columns = ("authored_at", "performed_start", "occurred_at")
    return project(
        tables.stacked(
            list(_TREATMENT_KINDS), "patient_id", *name_columns, *timestamp_columns
        ),
        "patient_id",
        kind=translate("resource_type", _TREATMENT_KINDS),
        name=f"coalesce(rx_text, {facts.PROCEDURE_NAME}, vaccine_text)",
        year=utc_year(f"coalesce({', '.join(timestamp_columns)})"),
    )
