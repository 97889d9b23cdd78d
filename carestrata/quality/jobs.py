"""Data quality jobs for a feed folder. Jobs that accept `output` write a table to that location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import datasets_from_entries, datasets_from_files
from carestrata.operators.relational import extend
from carestrata.plans.medallion import GATE_TABLES, Warehouse
from carestrata.quality import audits, quarantine, rules
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore, save


def reconciliation_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the silver and quarantine tables from the bundle files, and reconcile them with the files.

    `output` is rejected if it is a warehouse that loads from a landing folder.
    """
    run = Warehouse(spark, output).rebuild_from(
        Feed(spark, data_dir).files(), only=GATE_TABLES
    )
    return run.built["reconciliation"]


def rule_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the violations of every row-level rule, and append the counts to the run history at `output`."""
    results = rules.results_table(
        spark, audits.rule_results(datasets_from_entries(spark, data_dir))
    )
    draft = TableStore(spark, output).draft()
    draft.append(
        "rule_history",
        extend(results, run=str(draft.number), checked_at="current_timestamp()"),
    )
    draft.commit()
    return results


def quarantine_reference_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unresolved links to practitioners, organizations and locations."""
    return _save_issues(
        quarantine.unresolved_references(datasets_from_entries(spark, data_dir)),
        "reference_links",
        output,
    )


def quarantine_record_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine clinical records that reference a missing encounter, and encounters that reference a missing patient."""
    return _save_issues(
        quarantine.broken_record_links(datasets_from_entries(spark, data_dir)),
        "record_links",
        output,
    )


def quarantine_required_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records with a required field that is missing or fails type conversion."""
    return _save_issues(
        quarantine.missing_fields(datasets_from_entries(spark, data_dir)),
        "required_fields",
        output,
    )


def quarantine_stricter_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine clinical records of unknown patients, patients without a gender and observations without a code."""
    return _save_issues(
        quarantine.stricter_checks(datasets_from_entries(spark, data_dir)),
        "stricter_checks",
        output,
    )


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine files that are not bundles or do not contain exactly one patient, storing their raw text."""
    invalid_files = quarantine.bad_files(
        datasets_from_files(spark, data_dir)["bronze_bundles"]
    )
    return save(invalid_files, "quarantine_bad_files", output).drop("content")


def quarantine_duplicate_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine ids that occur more than once within a resource type."""
    return save(
        quarantine.duplicate_ids(Feed(spark, data_dir).all_entries()),
        "quarantine_duplicate_ids",
        output,
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all quarantined issues by rule, resource type and field."""
    return quarantine.summarize(datasets_from_entries(spark, data_dir)["quarantine"])


def link_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile resolved and quarantined link counts with the total for each link field; raise on a mismatch."""
    return audits.link_balance(datasets_from_entries(spark, data_dir))


def ambiguous_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List identifiers shared by multiple practitioners, organizations or locations, with their link counts."""
    return audits.ambiguous_keys(datasets_from_entries(spark, data_dir))


def location_links_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check location links at any depth in all resource types, distinguishing home visits from broken links."""
    tables = datasets_from_entries(spark, data_dir)
    return audits.location_routes(
        tables["patient_entries"], quarantine.reference_keys(tables)
    )


def record_accounting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile record counts by resource type, and save records of unknown type for manual review."""
    tables = datasets_from_entries(spark, data_dir)
    save(audits.unknown_records(tables["silver_entries"]), "unknown_records", output)
    return audits.record_accounting(tables)


def file_patient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each file's patient, and count its records that reference a different patient."""
    return audits.file_patients(Feed(spark, data_dir).entries())


def visit_document_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters without exactly one clinical note and one explanation of benefit, even when the totals match."""
    return audits.unpaired_visits(Feed(spark, data_dir).entries())


def _save_issues(issues: DataFrame, kind: str, output: str | None) -> DataFrame:
    """Save and return the issues. Only the stored table keeps `entry_index`, each issue's position in its file."""
    return save(issues, f"quarantine_{kind}", output).drop("entry_index")
