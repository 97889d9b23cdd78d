"""Jobs that each build one silver table from a feed directory.

Each job writes its table and data quality rule counts to the table store at `output` (by default a new
path under the shared directory) and returns the stored table. Violating a FAIL rule blocks publishing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import datasets_from_entries, get_storage_layout, write_table
from carestrata.operators.records import with_resource_as_json
from carestrata.operators.relational import union_all
from carestrata.plans import second_wave
from carestrata.silver import supporting
from carestrata.silver.entries import parse_bundles, explode_entries
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore, save


def silver_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode every bundle file into one row per record, with the resource serialized as JSON."""
    entries_df = with_resource_as_json(
        explode_entries(parse_bundles(Feed(spark, data_dir).files()))
    )
    draft = TableStore(spark, output).draft()
    draft.replace(
        "silver_entries",
        entries_df,
        replace(get_storage_layout("silver_entries"), partition_by=()),
    )
    return draft.commit()["silver_entries"]


def silver_practitioner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the practitioner table, including the NPI that patient records use as a lookup key."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_practitioner", output
    )


def silver_organization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the organization table (hospitals and clinics), including the identifier used to resolve references."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_organization", output
    )


def silver_location(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the location table, covering care sites and generic location kinds that have no identifier."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_location", output
    )


def silver_patient(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the patient table, excluding names, phone numbers and street addresses."""
    return write_table(datasets_from_entries(spark, data_dir), "silver_patient", output)


def silver_encounter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the encounter table with practitioner, organization and location references resolved."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_encounter", output
    )


def silver_condition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the condition table with the code, status and dates of each diagnosis."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_condition", output
    )


def silver_procedure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the procedure table with the code, period and location reference of each procedure."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_procedure", output
    )


def silver_immunization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the immunization table of administered vaccines."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_immunization", output
    )


def silver_medication_request(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the medication request table with the medication code or reference and the prescriber's NPI."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_medication_request", output
    )


def silver_observation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the observation table, including the value type of each observation."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_observation", output
    )


def silver_observation_component(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a table with one row per component of each multi-valued observation."""
    return write_table(
        datasets_from_entries(spark, data_dir), "silver_observation_component", output
    )


def silver_claim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the claim table, taking each claim's encounter from its first line item."""
    return write_table(datasets_from_entries(spark, data_dir), "silver_claim", output)


def flatten_benefit_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the benefit statement table with the stated, paid and claimed amounts for each encounter."""
    df = supporting.benefit_statements(Feed(spark, data_dir).entries())
    return save(df, "silver_benefit_statement", output)


def flatten_clinical_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the clinical note table with each encounter's note decoded to text."""
    df = supporting.clinical_notes(Feed(spark, data_dir).entries())
    return save(df, "silver_clinical_note", output)


def flatten_report_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the diagnostic report result table, joining each result to its observation in the same file."""
    df = supporting.report_results(Feed(spark, data_dir).entries())
    return save(df, "silver_report_result", output)


def flatten_other_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one table per minor clinical resource type and return their union."""
    version = supporting.store_minor_records(
        Feed(spark, data_dir).entries(), TableStore(spark, output)
    )
    return union_all(version[spec.table] for spec in supporting.MINOR_TYPES.values())


def flatten_practitioner_roles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the role table from reference data, mapping practitioners to their organizations and locations."""
    df = supporting.practitioner_roles(Feed(spark, data_dir).reference_entries())
    return save(df, "silver_practitioner_role", output)


def second_wave_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 13 supporting resource tables, validate their references, and reconcile record and reference counts."""
    feed = Feed(spark, data_dir)
    tables = second_wave.build(
        feed.entries(), feed.reference_entries(), TableStore(spark, output)
    )
    return tables[second_wave.BALANCE].drop("inside_found")


def prescription_drug_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the drug for every prescription, falling back to the referenced Medication record if needed."""
    return supporting.prescribed_drugs(Feed(spark, data_dir).entries())
