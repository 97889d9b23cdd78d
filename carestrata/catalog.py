"""Catalog of warehouse tables and the views used by quality checks and reports."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.datasets import Datasets, DatasetDefinition, split_by_resource_type
from carestrata.gold import dimensions, facts, statistics, views
from carestrata.gold.vocabulary import DEFAULT_AS_OF
from carestrata.operators.records import RECORD_GROUP, RECORD_GROUP_SQL, TYPED_TYPES
from carestrata.operators.relational import extend, project
from carestrata.quality import gate, ledger, quarantine, rules, source_gates
from carestrata.session import scratch_table
from carestrata.silver import encounters, entries, typed
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableWriteSpec, TableStore

# Included in every stored table's comment so that synthetic patients are not mistaken for real ones.
DEFAULT_LABEL = "SYNTHETIC"

# Each bronze row contains an entire file. Use small row groups, with a size check after every row, so that
# read batches fit in memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
    "parquet.enable.dictionary": "false",
}


def _define_typed_table(table: typed.TypedTable) -> DatasetDefinition:
    return DatasetDefinition(
        table.description, lambda t: table.flatten(t.entries_of(table.resource_type))
    )


def _build_entries(tables: Datasets) -> DataFrame:
    exploded_df = entries.explode_entries(
        extend(tables["bronze_bundles"], loaded_at="ingest_ts"), "loaded_at"
    )
    return extend(exploded_df, **{RECORD_GROUP: RECORD_GROUP_SQL})


def _build_encounters(t: Datasets) -> DataFrame:
    reference_tables = (
        t["silver_practitioner"],
        t["silver_organization"],
        t["silver_location"],
    )
    return encounters.resolve_links(t["unresolved_encounter"], *reference_tables)


TABLES = {
    "bronze_bundles": DatasetDefinition(
        "One row per file as it arrived: its raw text, the parsed document and its metadata.",
        lambda t: entries.bronze_rows(extend(t["files"], load_number="1")),
    ),
    "set_aside_files": DatasetDefinition(
        "Files that were taken out of bronze so that the others could be published, with the reason.",
        lambda t: t["bronze_bundles"].limit(0),
    ),
    "silver_entries": DatasetDefinition(
        "One row per record, kept whole and tagged with its file's patient.",
        _build_entries,
    ),
    **{table.name: _define_typed_table(table) for table in typed.TYPED_TABLES.values()},
    "silver_observation_component": DatasetDefinition(
        "The pieces of many-valued measurements.",
        lambda t: typed.observation_components(t["patient_entries"]),
    ),
    "silver_encounter": DatasetDefinition(
        "Visits with their doctor, organization and location resolved.",
        _build_encounters,
    ),
    "quarantine": DatasetDefinition(
        "One row per broken link or missing field, with the reason.",
        quarantine.all_issues,
    ),
    "gold_dim_patient": DatasetDefinition(
        "Patients with vital status, age and age band.",
        lambda t: dimensions.patients(t["silver_patient"], t.as_of),
    ),
    "gold_dim_organization": DatasetDefinition(
        "Hospitals and clinics.",
        lambda t: dimensions.build_dim_organization(t["silver_organization"]),
    ),
    "gold_fact_encounter": DatasetDefinition(
        "Visits with class name, length and cost.",
        lambda t: facts.build_fact_visit(
            t["silver_encounter"], views.get_visit_claims(t)
        ),
    ),
    "gold_fact_condition": DatasetDefinition(
        "Diagnoses, split into clinical conditions and social findings.",
        lambda t: facts.build_fact_condition(t["silver_condition"]),
    ),
    "gold_fact_medication": DatasetDefinition(
        "Prescriptions by medicine and date.",
        lambda t: facts.medications(t["silver_medication_request"]),
    ),
    "gold_fact_procedure": DatasetDefinition(
        "Procedures by name and date.",
        lambda t: facts.build_fact_procedure(t["silver_procedure"]),
    ),
    "gold_fact_immunization": DatasetDefinition(
        "Vaccines by name and date.",
        lambda t: facts.build_fact_immunization(t["silver_immunization"]),
    ),
    "gold_fact_vitals": DatasetDefinition(
        "Named vital signs and lab results.",
        lambda t: facts.build_fact_vital(t["readings"]),
    ),
    "gold_fact_claim": DatasetDefinition(
        "Claims by type, amount and date.",
        lambda t: facts.build_fact_claim(t["silver_claim"]),
    ),
    "gold_record_counts": DatasetDefinition(
        "Records and files per record type.",
        lambda t: statistics.count_records_by_type(t["silver_entries"]),
    ),
    "gold_load_statistics": DatasetDefinition(
        "Time, files, records and megabytes of each load.",
        lambda t: statistics.compute_load_statistics(t["bronze_bundles"]),
    ),
    "checked_fields": DatasetDefinition(
        "The links and required fields of the typed records.", quarantine.checked_fields
    ),
    "file_issues": DatasetDefinition(
        "Files that are no bundle, and records of unknown type.", ledger.file_issues
    ),
    "repeated_ids": DatasetDefinition(
        "The ids that occur more than once within a type.", ledger.repeated_ids
    ),
    "quarantine_ledger": DatasetDefinition(
        "Every open issue, with when it was first found.", ledger.open_issues
    ),
    "load_checks": DatasetDefinition(
        "Bad files among all that was loaded.", gate.load_checks
    ),
    "source_checks": DatasetDefinition(
        "The load against what was sent, and the sums of links.",
        source_gates.source_checks,
    ),
    "reconciliation": DatasetDefinition(
        "The totals that decide whether a run is published.", gate.reconciliation
    ),
}

VIEWS = {
    "patient_entries": DatasetDefinition(
        "The entries that supply patients' records.", lambda t: t["silver_entries"]
    ),
    "reference_entries": DatasetDefinition(
        "The entries that supply reference data.", lambda t: t["silver_entries"]
    ),
    quarantine.UNCHECKED: DatasetDefinition(
        "The fields that no update has checked yet.", lambda t: t["checked_fields"]
    ),
    "row_counts": DatasetDefinition(
        "The rows of each table that the gate counts.", gate.row_counts
    ),
    "readings": DatasetDefinition(
        "Observations and their components together.", views.readings
    ),
    "patients": DatasetDefinition(
        "One row per patient id, by its latest record.", views.patients
    ),
    "organization_names": DatasetDefinition(
        "One name per organization_key.", views.organization_names
    ),
    "visits": DatasetDefinition(
        "One row per visit record, with its organization_key.", views.visits
    ),
    "costed_visits": DatasetDefinition(
        "The same visits with their cost.", views.costed_visits
    ),
    "treatments": DatasetDefinition(
        "Prescriptions, procedures and vaccines together.", views.treatments
    ),
}


def build_datasets(
    *sources: Mapping[str, DataFrame], as_of: date = DEFAULT_AS_OF
) -> Datasets:
    """Return the datasets derived from `sources`, such as stored versions or ``{"files": df}``."""
    return Datasets(TABLES | VIEWS, ChainMap(*sources), as_of)


def datasets_from_entries(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> Datasets:
    """Build datasets from a feed whose files are already exploded into entries."""
    feed = Feed(spark, data_dir)
    sources = {
        "patient_entries": feed.entries(),
        "reference_entries": feed.reference_entries(),
    }
    return build_datasets(
        {**sources, "silver_entries": feed.all_entries()}, as_of=as_of
    )


def datasets_from_files(spark: SparkSession, data_dir: str) -> Datasets:
    """Build datasets from a feed's raw bundle files."""
    return build_datasets({"files": Feed(spark, data_dir).files()})


def datasets_for_checks(files: DataFrame) -> Datasets:
    """Parse `files` once and build datasets with only the columns needed by the quarantine and the quality gate."""
    file_columns = (
        "bundle_resource_type",
        "record_count",
        "file_size",
        "load_number",
        "ingest_ts",
    )
    exploded_df = entries.explode_entries(
        build_datasets({"files": files})["bronze_bundles"],
        *file_columns,
        keep_empty=True,
    )
    fields = typed.merge_field_expressions(
        TYPED_TYPES, quarantine.CHECKED_COLUMNS + quarantine.KEY_COLUMNS
    )
    projected_df = scratch_table(
        project(exploded_df, "* EXCEPT (resource, patient_id)", **fields),
        "checked-entries",
    )
    records = projected_df.filter("entry_index IS NOT NULL")
    sources = {
        "bronze_bundles": projected_df.filter("coalesce(entry_index, 0) = 0"),
        "silver_entries": records,
    }
    return build_datasets(
        sources,
        {"checked_fields": records},
        split_by_resource_type(records, TYPED_TYPES),
    )


def get_storage_layout(name: str, label: str = DEFAULT_LABEL) -> TableWriteSpec:
    """Return a dataset's write spec, including its table comment and the rule violations to count on write."""
    return TableWriteSpec(
        comment=f"{TABLES[name].description} The data is {label}.",
        counters=rules.violations(name),
        blockers=rules.blockers(name),
        partition_by=[RECORD_GROUP] if name == "silver_entries" else [],
        options=(
            _LARGE_ROW_PARQUET_OPTIONS
            if name in ("bronze_bundles", "set_aside_files")
            else {}
        ),
    )


def write_table(tables: Datasets, name: str, output: str | None = None) -> DataFrame:
    """Write a dataset and its rule violation counts to `output`. Return the written table even if it is not published."""
    df = tables[name]
    draft = TableStore(df.sparkSession, output).draft()
    draft.replace(name, df, get_storage_layout(name))
    return draft.commit()[name]
