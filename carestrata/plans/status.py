"""Operational reports on warehouse runs."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

from carestrata.functions.numbers import stable_sum
from carestrata.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_df,
    union_all,
)
from carestrata.plans.medallion import Run, Warehouse
from carestrata.sources.store import Version

_CLAIMS = "gold_fact_claim"
_RUN_SCHEMA = "delivery int, new_files bigint, files bigint, records bigint, passed boolean, published_delivery int"
_PUBLISHED_SCHEMA = (
    "published_patients bigint, published_visits bigint, published_claim_usd double"
)


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run with cumulative load counts, whether it passed, and the published totals after it."""
    runs = {run.built.number: run for run in warehouse.runs()}
    claim_totals = _claim_totals([run.built for run in runs.values() if run.published])
    rows, previous_file_count = [], 0
    for run in runs.values():
        file_count = run.bronze.row_count("bronze_bundles")
        row = {
            "delivery": run.delivery,
            "new_files": file_count - previous_file_count,
            "files": file_count,
            "records": run.built.row_count("silver_entries"),
            "passed": run.published,
        }
        if published_run := runs.get(run.built.published_number):
            row["published_delivery"] = published_run.delivery
            row["published_patients"] = published_run.built.row_count(
                "gold_dim_patient"
            )
            row["published_visits"] = published_run.built.row_count(
                "gold_fact_encounter"
            )
            row["published_claim_usd"] = claim_totals.get(published_run.built.number)
        rows.append(row)
        previous_file_count = file_count
    return create_local_df(warehouse.spark, rows, f"{_RUN_SCHEMA}, {_PUBLISHED_SCHEMA}")


def source_gate_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run with loaded versus announced counts, link counts and check results.

    `reconciled` indicates whether the run would have been published if the source gates were ignored.
    """
    count_columns = (
        "copied_files",
        "loaded_files",
        "types_differing",
        "links",
        "links_found",
        "links_quarantined",
    )
    schema = f"delivery int, {' bigint, '.join(count_columns)} bigint, reconciled boolean, published boolean"
    dfs = [create_local_df(warehouse.spark, [], schema)]
    for run in warehouse.runs():
        if "source_checks" in run.built:
            reconciled = all(
                name.startswith("source_checks.") for name in run.failed_rules
            )
            outcome = {"reconciled": str(reconciled), "published": str(run.published)}
            dfs.append(
                project(
                    run.built["source_checks"],
                    *count_columns,
                    delivery=str(run.delivery),
                    **outcome,
                )
            )
    return union_all(dfs)


def refresh_inventory(
    refresh_run: Run, previous_bronze: DataFrame, change_log: DataFrame
) -> DataFrame:
    """List the files present after a full refresh, with each file's record count, patient and `origin`.

    Files absent from `change_log` are 'kept'. Changed files are 'overwritten' if they were in
    `previous_bronze`, and 'added' otherwise.
    """
    files = refresh_run.bronze["bronze_bundles"]
    for file_attributes in (
        project(previous_bronze, "file_name", was_loaded="true"),
        project(change_log, "file_name", was_changed="true"),
        aggregate(
            refresh_run.built["silver_entries"],
            "file_name",
            "patient_id",
            unpacked="count(*)",
        ),
    ):
        files = files.join(file_attributes, "file_name", "left")
    origin = "CASE WHEN was_changed IS NULL THEN 'kept' WHEN was_loaded THEN 'overwritten' ELSE 'added' END"
    inventory = extend(files, origin=origin, records="coalesce(unpacked, 0)")
    return inventory.select(
        "file_name", "origin", "file_size", "text_sha256", "records", "patient_id"
    )


def _claim_totals(versions: Sequence[Version]) -> dict[int, float | None]:
    """Return the total claim amount per version, reading only the new rows of append-only versions."""
    if not versions:
        return {}
    base_versions = {
        current.number: previous
        for previous, current in pairwise(versions)
        if previous.tables[_CLAIMS].parts.keys() <= current.tables[_CLAIMS].parts.keys()
    }
    to_scan = {
        v.number: (
            v.added_since(base_versions[v.number]) if v.number in base_versions else v
        )
        for v in versions
    }
    claims = union_all(
        project(tables[_CLAIMS], "amount_usd", number=str(n))
        for n, tables in to_scan.items()
    )
    totals = dict(aggregate(claims, "number", total=stable_sum("amount_usd")).collect())
    for number, previous in base_versions.items():
        if totals.get(previous.number) is not None:
            totals[number] = float(
                Decimal(str(totals[previous.number]))
                + Decimal(str(totals.get(number) or 0))
            )
    return totals
