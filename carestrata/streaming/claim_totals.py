"""Incrementally maintain claim totals by year and type as claims and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.numbers import hundredths_remainder, to_hundredths
from carestrata.functions.sql import explode_rows, named_struct
from carestrata.functions.times import utc_year
from carestrata.operators.records import records
from carestrata.operators.relational import LOAD_ORDER, aggregate, project
from carestrata.session import checkpoint
from carestrata.silver.typed import CLAIM
from carestrata.sources.store import PendingVersion

VERSIONS = "claim_versions"
TOTALS = "claim_totals"
TOTAL_COLUMNS = ("billed_year", "claim_type", "claims", "amount_usd")


def extract_claim_versions(entries: DataFrame) -> DataFrame:
    """Return each claim record as its ID and a `claim` struct that sorts in load order, latest last."""
    claim_struct = named_struct(
        **{name: name for name in LOAD_ORDER},
        billed_year=utc_year(CLAIM.fields["billable_start"]),
        claim_type=CLAIM.fields["claim_type"],
        amount=CLAIM.fields["total_amount"],
    )
    return project(
        records(entries.filter("resource_id IS NOT NULL"), "Claim"),
        claim_id="resource_id",
        claim=claim_struct,
    )


def update_totals(versions: DataFrame, draft: PendingVersion) -> None:
    """Add new and updated claims to the totals, and retract the versions they supersede.

    Totals are stored in whole cents so that retractions leave no rounding error.
    """
    latest_claims = aggregate(versions, "claim_id", claim="max(claim)")
    if VERSIONS in draft:
        latest_claims = checkpoint(latest_claims)
        stored_versions = draft[VERSIONS].join(latest_claims, "claim_id", "left_semi")
        changes = latest_claims.join(
            aggregate(stored_versions, "claim_id", replaced="max(claim)"),
            "claim_id",
            "left",
        )
    else:
        changes = project(latest_claims, "*", replaced="if(false, claim, NULL)")
    changes = checkpoint(changes.filter("replaced IS NULL OR claim > replaced"))
    draft.append(VERSIONS, changes.select("claim_id", "claim"))

    signed_claims = project(
        changes,
        explode_rows(
            named_struct(claim="claim", sign="1"),
            named_struct(claim="replaced", sign="-1"),
        ),
    )
    deltas = project(
        signed_claims.filter("claim IS NOT NULL"),
        "claim.billed_year",
        "claim.claim_type",
        claims="sign",
        amounts="if(claim.amount IS NULL, 0, sign)",
        cents=f"sign * {to_hundredths('claim.amount')}",
        remainder=f"sign * {hundredths_remainder('claim.amount')}",
    )
    if TOTALS in draft:
        deltas = deltas.union(draft[TOTALS].select(*deltas.columns))
    totals = aggregate(
        deltas,
        "billed_year",
        "claim_type",
        amount_usd="if(sum(amounts) > 0, sum(cents) / 100 + sum(remainder), NULL)",
        **{
            name: f"sum({name})" for name in ("claims", "amounts", "cents", "remainder")
        },
    )
    draft.replace(TOTALS, totals.filter("claims > 0"))
