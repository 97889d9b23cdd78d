"""The quarantine ledger: a single table of all open data quality issues and when each was first detected.

Every update writes the ledger, even if it is not published, so use it to diagnose a blocked publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carestrata.datasets import Datasets
from carestrata.functions.sql import literal
from carestrata.operators.relational import aggregate, project, union_all
from carestrata.quality.audits import unknown_records

# rule_id values in addition to those defined in `quarantine`.
NOT_A_BUNDLE = "Q1"
REPEATED_ID = "Q5"
UNKNOWN_TYPE = "Q6"

_ENTRY_COLUMNS = ("file_name", "entry_index", "resource_type", "resource_id")
_ISSUE_KEY = ("file_name", "entry_index", "rule_id", "field")
_COLUMNS = (*_ENTRY_COLUMNS, "rule_id", "field", "raw_value", "detail")


def file_issues(tables: Datasets) -> DataFrame:
    """Return the issues that are independent of other files: non-bundle files and records of unknown type."""
    non_bundle_files = tables["bronze_bundles"].filter(
        "NOT bundle_resource_type <=> 'Bundle'"
    )
    detail_expr = "if(is_json, 'The file is JSON, but not a bundle', 'The file is not valid JSON')"
    unknown = unknown_records(tables["silver_entries"])
    return union_all(
        [
            project(
                unknown,
                *_ENTRY_COLUMNS,
                rule_id=literal(UNKNOWN_TYPE),
                detail="'The record type is missing or unknown'",
            ),
            project(
                non_bundle_files,
                "file_name",
                rule_id=literal(NOT_A_BUNDLE),
                detail=detail_expr,
            ),
        ]
    )


def repeated_ids(tables: Datasets) -> DataFrame:
    """Return duplicate (resource_type, resource_id) pairs, including nulls, with their count in `copies`."""
    return aggregate(
        tables["silver_entries"], "resource_type", "resource_id", copies="count(*)"
    ).filter("copies > 1")


def open_issues(
    tables: Datasets, earlier: DataFrame | None = None, delivery: int = 0
) -> DataFrame:
    """Return all currently open issues.

    Issues in the `earlier` ledger keep their first-seen delivery and timestamp; new ones are attributed to `delivery`.
    """
    duplicates = _null_safe_join(
        tables["silver_entries"],
        tables["repeated_ids"],
        "inner",
        "resource_type",
        "resource_id",
    )
    detail_expr = "concat('This type and id occur ', copies, ' times')"
    issues = union_all(
        [
            tables["file_issues"],
            tables["quarantine"].withColumnsRenamed(
                {"original_value": "raw_value", "reason": "detail"}
            ),
            project(
                duplicates,
                *_ENTRY_COLUMNS,
                rule_id=literal(REPEATED_ID),
                detail=detail_expr,
            ),
        ]
    )
    first_seen_exprs = {
        "found_delivery": str(delivery),
        "found_at": "current_timestamp()",
    }
    if earlier is not None:
        issues = _null_safe_join(
            issues, earlier.select(*_ISSUE_KEY, *first_seen_exprs), "left", *_ISSUE_KEY
        )
        first_seen_exprs = {
            name: f"coalesce({name}, {default})"
            for name, default in first_seen_exprs.items()
        }
    return project(issues, *_COLUMNS, **first_seen_exprs)


def _null_safe_join(
    left: DataFrame, right: DataFrame, how: str, *keys: str
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    join_condition = " AND ".join(f"{key} <=> _{key}" for key in keys)
    return left.join(
        right.withColumnsRenamed({key: f"_{key}" for key in keys}),
        expr(join_condition),
        how,
    )
