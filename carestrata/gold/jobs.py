"""Gold layer jobs. Each builds one table from a feed directory, writes it to `output` and returns it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import datasets_from_entries, datasets_from_files, write_table
from carestrata.gold.statistics import compute_landing_statistics
from carestrata.gold.vocabulary import DEFAULT_AS_OF
from carestrata.sources.store import save


def gold_dim_patient(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the patient dimension with vital status, plus age and age band at death or on `as_of`."""
    return write_table(
        datasets_from_entries(spark, data_dir, as_of), "gold_dim_patient", output
    )


def gold_dim_organization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the organization dimension (hospitals and clinics)."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_dim_organization", output
    )


def gold_fact_encounter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the visit fact table with class name, duration and institutional claim cost."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_encounter", output
    )


def gold_fact_condition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the condition fact table with cleaned names, classified as clinical conditions or social findings."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_condition", output
    )


def gold_fact_medication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the medication fact table with medication name, prescription date and year."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_medication", output
    )


def gold_fact_procedure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the procedure fact table with cleaned name, date and year."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_procedure", output
    )


def gold_fact_immunization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the immunization fact table with vaccine name, date and year."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_immunization", output
    )


def gold_fact_vitals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a long-format fact table of the known vital signs and lab results, including blood pressure."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_vitals", output
    )


def gold_fact_claim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the claim fact table with claim type, amount, date and year."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_fact_claim", output
    )


def gold_record_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count records and distinct files per resource type."""
    return write_table(
        datasets_from_entries(spark, data_dir), "gold_record_counts", output
    )


def gold_landing_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate file count, record count and megabytes by the minute the files landed."""
    return save(
        compute_landing_statistics(
            datasets_from_files(spark, data_dir)["bronze_bundles"]
        ),
        "gold_landing_statistics",
        output,
    )
