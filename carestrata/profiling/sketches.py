"""Approximate statistics for sources too large to count exactly, using one bounded-size sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.operators.relational import aggregate, project

_CODED_TYPES = (
    "Condition",
    "Procedure",
    "Observation",
    "Immunization",
    "MedicationRequest",
)

# A theta sketch of 2^14 hashes is exact up to that many patients, with a standard error of 0.8% beyond that.
# It retains the smallest hashes, so its estimate is unaffected by duplicates or row order.
_LOG_SKETCH_SIZE = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def patients_per_code(tables: Datasets) -> DataFrame:
    """Return the exact record count and approximate distinct patient count per resource type and medical code."""
    coded_records = project(
        tables.stacked(_CODED_TYPES, "patient_id", "code", "vaccine_code", "rx_code"),
        "resource_type",
        code="coalesce(code, vaccine_code, rx_code)",
        patient="if(patient_id IS NULL, NULL, xxhash64(patient_id))",
    )
    estimate_expr = (
        f"theta_sketch_estimate(theta_sketch_agg(patient, {_LOG_SKETCH_SIZE}))"
    )
    return aggregate(
        coded_records.filter("code IS NOT NULL"),
        "resource_type",
        "code",
        records="count(*)",
        approx_patients=estimate_expr,
    )


def value_percentiles(readings: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate 5th, 50th and 95th percentiles per code and unit."""
    quantiles = ", ".join(f"{quantile}D" for quantile in _QUANTILES.values())
    stats = aggregate(
        readings.filter("code IS NOT NULL AND value_num IS NOT NULL"),
        "code",
        "unit",
        readings="count(*)",
        min_value="min(value_num)",
        max_value="max(value_num)",
        quantiles=f"percentile_approx(value_num, array({quantiles}), {_QUANTILE_ACCURACY})",
    )
    quantile_columns = {
        name: f"quantiles[{index}]" for index, name in enumerate(_QUANTILES)
    }
    return project(stats, "*", **quantile_columns).drop("quantiles")
