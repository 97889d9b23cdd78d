"""Jobs that run the dashboard queries directly on a feed directory, without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import datasets_for_checks, datasets_from_entries
from carestrata.reports import export, pages
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore


def report_headline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline measures in a single row."""
    return pages.headline_measures(datasets_from_entries(spark, data_dir))


def report_patient_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by gender, by age band and vital status, and by marital status."""
    return pages.patient_breakdown(datasets_from_entries(spark, data_dir))


def report_visits_by_year_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and average duration by year and visit class."""
    return pages.visits_by_year_class(datasets_from_entries(spark, data_dir))


def report_visit_class_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, total cost and average cost by visit class."""
    return pages.visit_class_costs(datasets_from_entries(spark, data_dir))


def report_top_visit_types(
    spark: SparkSession, data_dir: str, year: int = pages.DEFAULT_YEAR
) -> DataFrame:
    """Return the 12 most frequent visit types in `year`."""
    return pages.top_visit_types(datasets_from_entries(spark, data_dir), year)


def report_top_organizations(
    spark: SparkSession, data_dir: str, year: int = pages.DEFAULT_YEAR
) -> DataFrame:
    """Return the top 10 organizations by visit count in `year`, and the top 10 by visit cost."""
    return pages.top_organizations(datasets_from_entries(spark, data_dir), year)


def report_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 clinical conditions and top 10 social findings by patient count."""
    return pages.top_conditions(datasets_from_entries(spark, data_dir))


def report_diagnosis_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new diagnoses by year and kind, and clinical diagnoses by status."""
    return pages.diagnosis_trend(datasets_from_entries(spark, data_dir))


def report_condition_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient counts for the 10 most common clinical conditions, pivoted by age band."""
    return pages.condition_age_pivot(datasets_from_entries(spark, data_dir))


def report_top_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 medications, procedures and vaccines by usage."""
    return pages.top_treatments(datasets_from_entries(spark, data_dir))


def report_treatments_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly prescription, procedure and vaccine counts as separate columns."""
    return pages.treatments_by_year(datasets_from_entries(spark, data_dir))


def report_vital_trend(
    spark: SparkSession, data_dir: str, measure: str = pages.DEFAULT_MEASURE
) -> DataFrame:
    """Return the yearly average of `measure`."""
    return pages.vital_trend(datasets_from_entries(spark, data_dir), measure)


def report_vitals_by_age(
    spark: SparkSession, data_dir: str, measure: str = pages.DEFAULT_MEASURE
) -> DataFrame:
    """Return the average `measure` by age band and gender, and average blood pressures by age band."""
    return pages.vitals_by_age(datasets_from_entries(spark, data_dir), measure)


def report_vital_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and overall average for each named measure and unit."""
    return pages.vital_measures(datasets_from_entries(spark, data_dir))


def report_claims_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim amounts by year and claim type, with each type's all-time total."""
    return pages.claims_by_year_type(datasets_from_entries(spark, data_dir))


def report_claims_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim amounts by patient age band."""
    return pages.claims_by_age_band(datasets_from_entries(spark, data_dir))


def report_location_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by location match type: identifier, id (home visits) or unmatched."""
    return pages.location_matches(datasets_from_entries(spark, data_dir))


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality page's metrics for the bundle files, even if the quality gate fails."""
    return pages.data_quality(datasets_for_checks(Feed(spark, data_dir).files()))


def dashboard_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dashboard's star schema to `output` and return referential integrity counts per relationship."""
    model = export.export_model(
        datasets_from_entries(spark, data_dir), TableStore(spark, output)
    )
    return export.relationship_health(model)
