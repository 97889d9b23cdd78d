"""Analytics jobs that read a feed directory. Jobs that accept `output` write their result there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.analytics import cost_model, costs, link_graph, patients
from carestrata.catalog import datasets_from_entries
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore, save


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits, diagnoses, treatments, observations and claims in one row per patient."""
    return patients.summarize_patient_activity(datasets_from_entries(spark, data_dir))


def vital_life_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each patient's yearly mean BMI, blood pressure and glucose with the previous measured year."""
    return patients.compute_lifetime_trend(datasets_from_entries(spark, data_dir))


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient counts and lift for pairs of co-occurring clinical conditions."""
    return patients.compute_condition_cooccurrence(
        datasets_from_entries(spark, data_dir)["gold_fact_condition"]
    )


def cost_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visit cost by diagnosed condition, visit type and year."""
    return costs.aggregate_cost_by_condition(datasets_from_entries(spark, data_dir))


def pharmacy_spend_by_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pharmacy claims to prescriptions and aggregate spend by medication and year."""
    return costs.aggregate_cost_by_medication(Feed(spark, data_dir).entries())


def visit_cost_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a cost model on visits before the holdout period, save it and score every visit."""
    visits = cost_model.build_visit_features(datasets_from_entries(spark, data_dir))
    return cost_model.train_and_score(visits, TableStore(spark, output))[
        cost_model.PREDICTIONS_TABLE
    ]


def record_link_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an edge list of all record links at any nesting depth, resolving each within its file."""
    return save(
        link_graph.edges(Feed(spark, data_dir).entries()), "record_link_edges", output
    )


def statement_link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records transitively reachable from each insurer statement (ExplanationOfBenefit)."""
    return link_graph.compute_statement_closure(Feed(spark, data_dir).entries())


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share records or reference each other, to detect duplicates and commingled patient histories."""
    return link_graph.group_linked_files(Feed(spark, data_dir).entries())
