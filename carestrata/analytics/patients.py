"""Patient history analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.numbers import stable_mean, stable_sum
from carestrata.functions.sql import is_in
from carestrata.functions.times import utc_date
from carestrata.gold.views import datasets_for_measures
from carestrata.gold.vocabulary import BLOOD_PRESSURES, CLINICAL
from carestrata.operators.overlap import count_cooccurrences
from carestrata.operators.relational import aggregate, lookup, project
from carestrata.session import scratch_table

_ACTIVITY_RESOURCE_TYPES = {
    "visits": "Encounter",
    "diagnoses": "Condition",
    "prescriptions": "MedicationRequest",
    "procedures": "Procedure",
    "vaccines": "Immunization",
    "observations": "Observation",
    "claims": "Claim",
}
LIFETIME_TREND_MEASURES = ("BMI", *BLOOD_PRESSURES, "Glucose")


def summarize_patient_activity(tables: Datasets) -> DataFrame:
    """Return one row per patient with record counts by type, total claim amount, and first and last visit dates."""
    activity = aggregate(
        tables.stacked(
            list(_ACTIVITY_RESOURCE_TYPES.values()),
            "patient_id",
            "total_amount",
            "start_at",
        ),
        "patient_id",
        **{
            name: f"count_if(resource_type = '{resource_type}')"
            for name, resource_type in _ACTIVITY_RESOURCE_TYPES.items()
        },
        claim_amount_usd=stable_sum("total_amount"),
        first_visit=utc_date("min(start_at)"),
        last_visit=utc_date("max(start_at)"),
    )
    patients = tables["patients"].select("patient_id", "gender", "age_band")
    return patients.join(activity, "patient_id", "left").fillna(
        0, list(_ACTIVITY_RESOURCE_TYPES)
    )


def compute_lifetime_trend(
    tables: Datasets, measures: tuple[str, ...] = LIFETIME_TREND_MEASURES
) -> DataFrame:
    """Compute the yearly mean per patient and measure, along with the mean for the previous year with readings.

    The window runs over yearly aggregates, so each partition has one row per year regardless of the reading count.
    """
    readings = datasets_for_measures(tables, *measures)["gold_fact_vitals"].filter(
        is_in("measure", measures)
    )
    agg_exprs = {"readings": "count(*)", "mean": stable_mean("value")}
    yearly_stats = aggregate(
        readings, "patient_id", "measure", "measured_year", **agg_exprs
    )
    birth_years = project(
        tables["patients"], "patient_id", birth_year="year(birth_date)"
    )
    window = "OVER (PARTITION BY patient_id, measure ORDER BY measured_year)"
    return project(
        yearly_stats.filter(
            "patient_id IS NOT NULL AND measured_year IS NOT NULL"
        ).join(birth_years, "patient_id", "left"),
        "patient_id",
        "measure",
        "measured_year",
        age_reached="measured_year - birth_year",
        readings="readings",
        mean_value="mean",
        previous_year=f"lag(measured_year) {window}",
        previous_mean=f"lag(mean) {window}",
    )


def compute_condition_cooccurrence(diagnoses: DataFrame) -> DataFrame:
    """Count patients per pair of co-occurring clinical conditions. `lift` is the ratio of observed to expected counts."""
    clinical_df = diagnoses.filter(
        f"condition_kind = '{CLINICAL}' AND patient_id IS NOT NULL AND condition IS NOT NULL"
    )
    patient_conditions = scratch_table(
        project(clinical_df, owner="patient_id", item="condition").distinct(),
        "diagnosed",
    )
    total_patients = (
        aggregate(patient_conditions, patients="count(DISTINCT owner)").first().patients
    )
    prevalence = aggregate(patient_conditions, "item", patients="count(*)")
    pairs = count_cooccurrences(patient_conditions)
    for side in "ab":
        pairs = lookup(
            pairs, prevalence.toDF("item", f"patients_{side}"), item=f"item_{side}"
        )
    return project(
        pairs,
        condition_a="item_a",
        condition_b="item_b",
        patients_both="owners",
        patients_a="patients_a",
        patients_b="patients_b",
        lift=f"double(owners) * {total_patients} / (double(patients_a) * patients_b)",
    )
