"""The publication gate: reconcile source files with tables to detect lost, duplicated or malformed data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.sql import is_in, literal, translate
from carestrata.operators.relational import (
    aggregate,
    extend,
    project,
    cross_join_all,
    union_all,
)
from carestrata.quality import rules
from carestrata.silver.typed import TYPED_TABLES

# The final silver table for each flattened resource type. Encounters are final only once their links are resolved.
SILVER_TABLE_BY_TYPE = {name: table.name for name, table in TYPED_TABLES.items()} | {
    "Encounter": "silver_encounter"
}
COUNTED_TABLES = (*SILVER_TABLE_BY_TYPE.values(), "quarantine")

# Every encounter has one clinical note and one explanation of benefit, so these three counts must match.
PER_VISIT = {
    "encounters": "Encounter",
    "document_references": "DocumentReference",
    "explanations_of_benefit": "ExplanationOfBenefit",
}

TOTALS = (
    "files_in_bronze",
    "files_not_bundles",
    "records_in_bronze",
    "rows_in_silver",
    "patient_files_without_one_patient",
    *PER_VISIT,
    "duplicate_resource_ids",
    "typed_rows_missing",
    "quarantined_issues",
)


def reconciliation(tables: Datasets) -> DataFrame:
    """Return one row of `TOTALS`, computed from the tables themselves, and whether all gate rules passed."""
    table_totals = _table_totals(tables["gold_record_counts"], tables["row_counts"])
    duplicate_totals = aggregate(
        tables["repeated_ids"], duplicate_resource_ids="count(*)"
    )
    totals = cross_join_all([tables["load_checks"], table_totals, duplicate_totals])
    any_violation = " OR ".join(rules.violations("reconciliation").values())
    counts = project(totals, **{name: f"coalesce({name}, 0)" for name in TOTALS})
    return extend(
        counts, passed=f"NOT ({any_violation})", checked_at="current_timestamp()"
    )


def load_checks(tables: Datasets) -> DataFrame:
    """Compute the totals that depend only on files and entries, so this can run while other tables are built."""
    file_totals = aggregate(
        tables["bronze_bundles"],
        files_in_bronze="count(*)",
        files_not_bundles="count_if(NOT bundle_resource_type <=> 'Bundle')",
        records_in_bronze="sum(record_count)",
    )
    patient_entries = tables["silver_entries"].filter("bundle_type = 'transaction'")
    per_file = aggregate(
        patient_entries, "file_name", patients="count_if(resource_type = 'Patient')"
    )
    return cross_join_all(
        [
            file_totals,
            aggregate(
                per_file, patient_files_without_one_patient="count_if(patients <> 1)"
            ),
        ]
    )


def row_counts(tables: Datasets) -> DataFrame:
    """Return the row count (`rows`) of each `table` in `COUNTED_TABLES`."""
    return union_all(
        aggregate(tables[name], table=literal(name), rows="count(*)")
        for name in COUNTED_TABLES
    )


def _table_totals(record_counts: DataFrame, table_row_counts: DataFrame) -> DataFrame:
    """Aggregate record and typed row counts over a union, so a type present on only one side is still included."""
    resource_type_expr = translate(
        "table", {table: name for name, table in SILVER_TABLE_BY_TYPE.items()}
    )
    counts_by_type = aggregate(
        union_all(
            [record_counts, extend(table_row_counts, resource_type=resource_type_expr)]
        ),
        "resource_type",
        records="coalesce(sum(records), 0)",
        typed_rows="coalesce(sum(rows), 0)",
        issues="sum(rows) FILTER (WHERE table = 'quarantine')",
    )
    return aggregate(
        counts_by_type,
        rows_in_silver="sum(records)",
        typed_rows_missing=f"sum(abs(records - typed_rows)) FILTER (WHERE {is_in('resource_type', TYPED_TABLES)})",
        quarantined_issues="sum(issues)",
        **{
            column: f"sum(records) FILTER (WHERE resource_type = '{type_name}')"
            for column, type_name in PER_VISIT.items()
        },
    )
