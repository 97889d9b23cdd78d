"""Row-level data quality rules.

Rows that violate a rule are never dropped. WARN violations are only counted; FAIL violations also block
the run from being published. A condition that evaluates to null counts as a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.relational import create_local_df
from carestrata.sources.store import Version

WARN, FAIL = "WARN", "FAIL"


@dataclass(frozen=True)
class Rule:
    table: str
    name: str
    action: str
    holds: str

    @property
    def full_name(self) -> str:
        return f"{self.table.removeprefix('silver_')}.{self.name}"

    @property
    def broken(self) -> str:
        return f"({self.holds}) IS NOT TRUE"


@dataclass(frozen=True)
class RuleResult:
    rule: str
    action: str
    checked: int
    violations: int
    stops_run: bool


RULES = (
    Rule("bronze_bundles", "is_bundle", WARN, "bundle_resource_type = 'Bundle'"),
    Rule("silver_entries", "has_resource_type", FAIL, "resource_type IS NOT NULL"),
    Rule("silver_entries", "has_full_url", FAIL, "full_url IS NOT NULL"),
    Rule("silver_practitioner", "has_npi", FAIL, "npi IS NOT NULL"),
    Rule("silver_organization", "has_key", FAIL, "link_key IS NOT NULL"),
    Rule(
        "silver_location",
        "has_key_or_is_kind",
        FAIL,
        "link_key IS NOT NULL OR mode = 'kind'",
    ),
    Rule("silver_patient", "has_birth_date", WARN, "birth_date IS NOT NULL"),
    Rule("silver_patient", "has_gender", WARN, "gender IS NOT NULL"),
    Rule("silver_encounter", "has_start", WARN, "start_at IS NOT NULL"),
    Rule("silver_condition", "has_code", WARN, "code IS NOT NULL"),
    Rule("silver_procedure", "has_code", WARN, "code IS NOT NULL"),
    Rule("silver_immunization", "has_vaccine_code", WARN, "vaccine_code IS NOT NULL"),
    Rule(
        "silver_medication_request",
        "drug_code_or_reference",
        WARN,
        "rx_code IS NOT NULL OR medication_link IS NOT NULL",
    ),
    Rule("silver_observation", "has_value_type", WARN, "value_type IS NOT NULL"),
    Rule("silver_observation_component", "has_code", WARN, "code IS NOT NULL"),
    Rule("silver_claim", "has_total", WARN, "total_amount IS NOT NULL"),
    Rule(
        "reconciliation",
        "no_record_lost_in_unpacking",
        FAIL,
        "records_in_bronze = rows_in_silver",
    ),
    Rule("reconciliation", "all_files_are_bundles", FAIL, "files_not_bundles = 0"),
    Rule(
        "reconciliation",
        "patient_files_hold_one_patient",
        FAIL,
        "patient_files_without_one_patient = 0",
    ),
    Rule(
        "reconciliation",
        "visits_notes_and_statements_agree",
        FAIL,
        "encounters = document_references AND encounters = explanations_of_benefit",
    ),
    Rule("reconciliation", "no_id_loaded_twice", FAIL, "duplicate_resource_ids = 0"),
    Rule(
        "reconciliation", "no_record_lost_in_flattening", FAIL, "typed_rows_missing = 0"
    ),
    Rule(
        "source_checks",
        "all_copied_files_loaded",
        FAIL,
        "copied_files IS NULL OR copied_files = loaded_files + set_aside_files",
    ),
    Rule("source_checks", "types_match_profile", FAIL, "types_differing = 0"),
    Rule("source_checks", "links_add_up", FAIL, "link_fields_unbalanced = 0"),
    Rule(
        "source_checks",
        "every_record_accounted_for",
        FAIL,
        "unknown_records = unknown_records_quarantined",
    ),
)


def violations(table: str) -> dict[str, str]:
    """Map each rule name for `table` to a SQL predicate that matches violating rows."""
    return {rule.name: rule.broken for rule in RULES if rule.table == table}


def blockers(table: str) -> dict[str, str]:
    """Map each rule for `table` that can block publication to its fully qualified name."""
    return {
        rule.name: rule.full_name
        for rule in RULES
        if rule.table == table and rule.action == FAIL
    }


def evaluate_rules(counts: Mapping[str, Mapping[str, int]]) -> list[RuleResult]:
    """Evaluate the rules for each table in `counts`, using its "rows" total and per-rule violation counts."""
    results = []
    for rule in RULES:
        if rule.table in counts:
            row_count, violation_count = (
                counts[rule.table].get(key, 0) for key in ("rows", rule.name)
            )
            results.append(
                RuleResult(
                    rule.full_name,
                    rule.action,
                    row_count,
                    violation_count,
                    rule.action == FAIL and violation_count > 0,
                )
            )
    return results


def evaluate_stored_tables(*versions: Version) -> list[RuleResult]:
    """Evaluate rules for stored tables using counts collected at write time. No data is read."""
    return evaluate_rules(
        {
            name: table.counts
            for version in versions
            for name, table in version.tables.items()
        }
    )


def failures(results: Iterable[RuleResult]) -> list[str]:
    """Return the names of the rules that fail the run."""
    return [result.rule for result in results if result.stops_run]


def results_table(spark: SparkSession, results: Iterable[RuleResult]) -> DataFrame:
    """Convert rule results to a DataFrame with one row per rule."""
    schema = "rule string, action string, checked bigint, violations bigint, stops_run boolean"
    return create_local_df(spark, [asdict(result) for result in results], schema)
