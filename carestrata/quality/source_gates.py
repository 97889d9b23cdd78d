"""Quality gates that reconcile an update against source delivery counts and independent control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.operators.relational import (
    aggregate,
    project,
    cross_join_all,
    union_all,
)
from carestrata.quality import audits, ledger, quarantine
from carestrata.silver.entries import RECORD_HEADERS

EXPECTED = "expected_counts"

_COUNTS = (
    "loaded_files",
    "set_aside_files",
    "types_differing",
    "links",
    "links_found",
    "links_quarantined",
    "link_fields_unbalanced",
    "unknown_records",
    "unknown_records_quarantined",
)


def type_counts(bundles: DataFrame) -> DataFrame:
    """Count `records` per resource_type in parsed bundles. `files` counts each file under its first record's type."""
    types_df = bundles.selectExpr(
        f"posexplode_outer({RECORD_HEADERS}.resourceType) AS (place, resource_type)"
    )
    return aggregate(
        types_df,
        "resource_type",
        records="count(place)",
        files="count_if(coalesce(place, 0) = 0)",
    )


def source_checks(tables: Datasets) -> DataFrame:
    """Return one row of counts for the source_checks rules. `copied_files` is null without expected counts.

    Intentionally excluded files and their records are treated as accounted for.
    """
    unresolved_df = tables["quarantine"].filter(
        f"rule_id = '{quarantine.MISSING_REFERENCE}'"
    )
    link_counts_df = audits.count_link_outcomes(
        quarantine.reference_links(tables),
        quarantine.reference_keys(tables),
        unresolved_df,
    )
    unknown_count_expr = f"count_if(rule_id = '{ledger.UNKNOWN_TYPE}')"
    totals = [
        aggregate(tables["gold_load_statistics"], loaded_files="sum(files)"),
        aggregate(
            link_counts_df,
            links="sum(links)",
            links_found="sum(by_identifier + by_id)",
            links_quarantined="sum(not_found)",
            link_fields_unbalanced=f"count_if({audits.UNBALANCED})",
        ),
        aggregate(
            audits.unknown_records(tables["gold_record_counts"]),
            unknown_records="sum(records)",
        ),
        aggregate(
            tables["file_issues"], unknown_records_quarantined=unknown_count_expr
        ),
    ]
    actual_counts = [tables["gold_record_counts"]]
    if tables.is_given("set_aside_files"):
        actual_counts.append(type_counts(tables["set_aside_files"]))
        totals.append(aggregate(tables["set_aside_files"], set_aside_files="count(*)"))
    if tables.is_given(EXPECTED):
        negated_expected_df = project(
            tables[EXPECTED], "resource_type", records="-records"
        )
        diff_df = aggregate(
            union_all([negated_expected_df, *actual_counts]),
            "resource_type",
            surplus="sum(records)",
        )
        totals.append(aggregate(diff_df, types_differing="count_if(surplus <> 0)"))
        totals.append(
            aggregate(tables[EXPECTED], copied_files="coalesce(sum(files), 0)")
        )
    totals_df = cross_join_all(totals)
    count_exprs = {
        name: f"coalesce({name}, 0)" if name in totals_df.columns else "0L"
        for name in _COUNTS
    }
    return project(
        totals_df,
        copied_files="copied_files" if tables.is_given(EXPECTED) else "bigint(NULL)",
        **count_exprs,
    )
