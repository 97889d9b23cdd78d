"""Export the gold tables as a star schema for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.sql import explode_rows, literal, named_struct
from carestrata.gold.dimensions import AGE_BAND_ORDER
from carestrata.gold.facts import INPUT_COLUMNS, INPUT_TYPES
from carestrata.gold.vocabulary import MODEL_YEARS
from carestrata.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_df,
    union_all,
)
from carestrata.session import run_in_parallel
from carestrata.sources.store import TableStore, Version

# Table schemas that the dashboard depends on. Warehouse columns not listed here are never exported.
MODEL = {
    "gold_fact_encounter": (
        "encounter_id string, patient_id string, visit_class string, visit_type string, reason_text string,"
        " visit_date date, visit_year int, duration_minutes double, organization_id string,"
        " location_match string, claim_cost_usd double"
    ),
    "gold_fact_vitals": (
        "patient_id string, measure string, measure_group string, value double, unit string,"
        " measured_date date, measured_year int"
    ),
    "gold_fact_condition": (
        "condition_id string, patient_id string, condition_kind string, condition string,"
        " clinical_status string, onset_date date, onset_year int, is_ongoing boolean"
    ),
    "gold_fact_medication": (
        "medication_request_id string, patient_id string, status string, medicine string,"
        " prescribed_date date, prescribed_year int"
    ),
    "gold_fact_procedure": (
        "procedure_id string, patient_id string, procedure string, performed_date date, performed_year int"
    ),
    "gold_fact_immunization": (
        "immunization_id string, patient_id string, vaccine string, vaccine_date date, vaccine_year int"
    ),
    "gold_fact_claim": (
        "claim_id string, patient_id string, claim_type string, amount_usd double, billed_date date,"
        " billed_year int"
    ),
    "gold_dim_patient": (
        "patient_id string, gender string, birth_date date, is_deceased boolean, vital_status string,"
        " death_year int, age_years bigint, age_band string, marital_status string, city string"
    ),
    "gold_dim_organization": "organization_id string, organization string, organization_type string, city string",
}

# Table schemas for the data quality page, exported only when the source warehouse provides the tables.
QUALITY_MODEL = {
    "gold_record_counts": "resource_type string, records bigint, files bigint",
    "gold_load_statistics": "load_number int, loaded_at timestamp, files bigint, records bigint, megabytes double",
    "reconciliation": (
        "files_in_bronze bigint, files_not_bundles bigint, records_in_bronze bigint, rows_in_silver bigint,"
        " duplicate_resource_ids bigint, typed_rows_missing bigint, quarantined_issues bigint"
    ),
}

YEARS = "dim_year"

# Each dimension's table and primary key, followed by each fact table's foreign keys.
DIMENSION_KEYS = {
    "patient": ("gold_dim_patient", "patient_id"),
    "organization": ("gold_dim_organization", "organization_id"),
    "year": (YEARS, "year"),
}
RELATIONSHIPS = {
    "gold_fact_encounter": {
        "patient": "patient_id",
        "year": "visit_year",
        "organization": "organization_id",
    },
    "gold_fact_condition": {"patient": "patient_id", "year": "onset_year"},
    "gold_fact_medication": {"patient": "patient_id", "year": "prescribed_year"},
    "gold_fact_procedure": {"patient": "patient_id", "year": "performed_year"},
    "gold_fact_immunization": {"patient": "patient_id", "year": "vaccine_year"},
    "gold_fact_vitals": {"patient": "patient_id", "year": "measured_year"},
    "gold_fact_claim": {"patient": "patient_id", "year": "billed_year"},
}


def export_model(tables: Datasets, store: TableStore) -> Version:
    """Write the full model as a new version in `store`, atomically replacing the previous export."""
    tables = tables.flattened_once(INPUT_TYPES, *INPUT_COLUMNS)
    schemas = MODEL | {
        name: schema for name, schema in QUALITY_MODEL.items() if tables.is_given(name)
    }
    draft = store.draft(empty=True)

    def build_model_table(name: str) -> DataFrame:
        if name == YEARS:
            return project(
                store.spark.range(MODEL_YEARS.start, MODEL_YEARS.stop, 1, 1),
                year="int(id)",
            )
        columns = (column.split() for column in schemas[name].split(","))
        df = project(
            tables[name],
            **{
                column: f"CAST(`{column}` AS {data_type})"
                for column, data_type in columns
            },
        )
        return (
            extend(df, age_band_order=AGE_BAND_ORDER)
            if "age_band" in df.columns
            else df
        )

    run_in_parallel(
        store.spark,
        lambda name: draft.replace(name, build_model_table(name)),
        [*schemas, YEARS],
    )
    return draft.commit(relationships=RELATIONSHIPS)


def relationship_health(model: Version) -> DataFrame:
    """Count fact rows with null, matched and orphaned foreign keys for each relationship in an export."""

    def unpivot_keys(
        table: str, columns: dict[str, str], **extra_columns: str
    ) -> DataFrame:
        keys = (
            named_struct(dimension=literal(name), key=f"string({column})")
            for name, column in columns.items()
        )
        return project(model[table], explode_rows(*keys), **extra_columns)

    fact_keys_df = union_all(
        unpivot_keys(fact, columns, fact=literal(fact))
        for fact, columns in RELATIONSHIPS.items()
    )
    dim_keys_df = union_all(
        unpivot_keys(table, {name: key}, known="true")
        for name, (table, key) in DIMENSION_KEYS.items()
    )
    counts_df = aggregate(fact_keys_df, "fact", "dimension", "key", n="count(*)")
    pairs = [
        {"fact": fact, "dimension": name}
        for fact, columns in RELATIONSHIPS.items()
        for name in columns
    ]
    pairs_df = create_local_df(
        model.store.spark, pairs, "fact string, dimension string"
    )
    return aggregate(
        union_all(
            [
                counts_df.join(dim_keys_df.distinct(), ["dimension", "key"], "left"),
                extend(pairs_df, n="0"),
            ]
        ),
        "fact",
        "dimension",
        fact_rows="sum(n)",
        null_keys="sum(if(key IS NULL, n, 0))",
        matched="sum(if(known, n, 0))",
        orphans="sum(if(key IS NOT NULL AND known IS NULL, n, 0))",
    )
