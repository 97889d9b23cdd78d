"""Visit and medication costs. Visits, claims, diagnoses and prescriptions are deduplicated to their latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.links import reference_at, target
from carestrata.functions.numbers import stable_sum
from carestrata.functions.times import utc_year
from carestrata.gold.facts import CONDITION_NAME
from carestrata.gold.views import get_latest_records
from carestrata.gold.vocabulary import VISIT_CLAIM_TYPE
from carestrata.operators.records import records
from carestrata.operators.relational import (
    LOAD_ORDER,
    aggregate,
    extend,
    latest,
    lookup,
    project,
)
from carestrata.silver.supporting import prescribed_drugs, prescriptions
from carestrata.silver.typed import CLAIM, CONDITION, ENCOUNTER


def get_current_visits(tables: Datasets, *columns: str) -> DataFrame:
    """Return the latest record per visit id with `columns` and cost_usd, which is null if no amount was billed."""
    claims = get_latest_records(
        tables, CLAIM, "encounter_id", "claim_type", "total_amount"
    )
    visit_claims = claims.filter(f"claim_type = '{VISIT_CLAIM_TYPE}'")
    costs = aggregate(visit_claims, "encounter_id", cost_usd=stable_sum("total_amount"))
    return get_latest_records(tables, ENCOUNTER, *columns).join(
        costs, "encounter_id", "left"
    )


def aggregate_cost_by_condition(tables: Datasets) -> DataFrame:
    """Aggregate visit count and cost by condition, visit type and year. A visit counts toward each of its conditions."""
    visits = get_current_visits(tables, "type_text", "start_at")
    conditions = get_latest_records(tables, CONDITION, "encounter_id", "code_text")
    diagnoses = project(conditions, "encounter_id", condition=CONDITION_NAME)
    visit_conditions = (
        diagnoses.filter("condition IS NOT NULL")
        .distinct()
        .join(visits, "encounter_id")
    )
    enriched_df = extend(
        visit_conditions, visit_type="type_text", visit_year=utc_year("start_at")
    )
    agg_exprs = {"visits": "count(*)", "cost_usd": stable_sum("cost_usd")}
    return aggregate(enriched_df, "condition", "visit_type", "visit_year", **agg_exprs)


def aggregate_cost_by_medication(entries: DataFrame) -> DataFrame:
    """Join pharmacy claims to prescriptions and aggregate claim count, patient count and amount by medication and year.

    Claims with no matching prescription are kept and grouped separately.
    """
    claims = project(
        records(entries, "Claim"),
        *LOAD_ORDER,
        "resource_id",
        **{
            name: CLAIM.fields[name]
            for name in ("claim_type", "patient_id", "total_amount")
        },
        billed_year=utc_year(CLAIM.fields["billable_start"]),
        prescription_id=target(reference_at("prescription")),
    )
    pharmacy_claims = latest(claims, "resource_id").filter("claim_type = 'pharmacy'")
    drugs = prescribed_drugs(
        entries, latest(prescriptions(entries), "medication_request_id")
    )
    drugs = drugs.select("medication_request_id", "route", "rx_code", "medicine")
    joined_df = lookup(pharmacy_claims, drugs, medication_request_id="prescription_id")
    group_keys = ("prescription_found", "rx_code", "medicine", "billed_year")
    agg_exprs = {
        "claims": "count(*)",
        "patients": "count(DISTINCT patient_id)",
        "amount_usd": stable_sum("total_amount"),
    }
    return aggregate(
        extend(joined_df, prescription_found="route IS NOT NULL"),
        *group_keys,
        **agg_exprs,
    )
