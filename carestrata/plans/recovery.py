"""Recover a blocked warehouse by excluding the files that prevent it from publishing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from carestrata.gold.vocabulary import DEFAULT_AS_OF
from carestrata.operators.relational import aggregate, lookup, project, union_all
from carestrata.plans.medallion import Run, Warehouse
from carestrata.quality import gate, rules
from carestrata.session import scratch_table

KEPT = "kept"

# Order matters: the first matching condition determines a file's outcome.
_FAULT_CONDITIONS = {
    "not_a_bundle": "NOT bundle_resource_type <=> 'Bundle'",
    "not_one_patient": "bundle_type = 'transaction' AND patients <> 1",
    "failed_rule": "breaks_rule",
    "bad_id": "has_bad_id",
    "visit_pattern": f"least({', '.join(gate.PER_VISIT)}) <> greatest({', '.join(gate.PER_VISIT)})",
}


@dataclass(frozen=True)
class Recovery:
    """The result of a recovery: the `outcomes` for all files that were in bronze, and the `run` over those kept."""

    outcomes: DataFrame
    run: Run

    def report(self) -> DataFrame:
        """Return each file's outcome, whether the run was published, and the file's published record count."""
        published = str(self.run.published)
        visible_counts = aggregate(
            self.run.built["silver_entries"].filter(published),
            "file_name",
            shown="count(*)",
        )
        joined = self.outcomes.join(visible_counts, "file_name", "left")
        return project(
            joined,
            *self.outcomes.columns,
            published=published,
            visible_records="coalesce(shown, 0)",
        )


def recover(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> Recovery:
    """Exclude invalid and superseded files, then rebuild all tables from the remaining files.

    The raw text and outcome of each excluded file are retained in a separate table. Only a full refresh reloads
    these files; later updates skip them. The new tables are published only if they pass every rule.
    """
    outcomes = scratch_table(file_outcomes(warehouse.build(as_of)), "file-outcomes")
    excluded_files = scratch_table(
        outcomes.filter(f"outcome <> '{KEPT}'").drop("records"), "reasons"
    )
    if not excluded_files.isEmpty():
        warehouse.bronze.set_aside(excluded_files)
    return Recovery(outcomes, warehouse.build(as_of))


def file_outcomes(run: Run) -> DataFrame:
    """Return (file_name, records, outcome, superseded_by) per file, reading only narrow columns of the run's tables.

    A valid file is superseded by the latest valid file that arrived after it and shares a record with it.
    """
    id_counts = aggregate(
        run.built["silver_entries"],
        "file_name",
        "resource_type",
        "resource_id",
        copies="count(*)",
    )
    counted_types = {"patients": "Patient", **gate.PER_VISIT}
    file_stats = aggregate(
        id_counts,
        "file_name",
        has_bad_id="bool_or(resource_id IS NULL OR copies > 1)",
        **{
            column: f"sum(if(resource_type = '{name}', copies, 0))"
            for column, name in counted_types.items()
        },
    )
    blocking_rules = [
        rule
        for rule in rules.RULES
        if rule.action == rules.FAIL and rule.table.startswith("silver_")
    ]
    violations = union_all(
        run.built[rule.table].filter(rule.broken).select("file_name")
        for rule in blocking_rules
    )
    files = run.bronze["bronze_bundles"].join(file_stats, "file_name", "left")
    files = project(
        files.join(
            project(violations.distinct(), "file_name", breaks_rule="true"),
            "file_name",
            "left",
        ),
        "file_name",
        arrival="struct(delivery, file_name)",
        records="bigint(coalesce(record_count, 0))",
        fault=f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in _FAULT_CONDITIONS.items())} END",
    )
    files = scratch_table(files, "file-faults")

    join_keys = {"resource_type": "resource_type", "resource_id": "resource_id"}
    duplicates = lookup(
        run.built["silver_entries"], run.built["repeated_ids"], "left_semi", **join_keys
    )
    candidates = duplicates.join(files.filter("fault IS NULL"), "file_name").select(
        *join_keys, "file_name", "arrival"
    )
    superseded = lookup(
        candidates, aggregate(candidates, *join_keys, last="max(arrival)"), **join_keys
    ).filter("last > arrival")
    return project(
        files.join(
            aggregate(superseded, "file_name", superseded_by="max(last).file_name"),
            "file_name",
            "left",
        ),
        "file_name",
        "records",
        outcome=f"coalesce(fault, if(superseded_by IS NULL, '{KEPT}', 'superseded'))",
        superseded_by="superseded_by",
    )
